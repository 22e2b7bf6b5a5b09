"""Quality filters for texts that are too short, repetitive, or atypical of their language.

Each text is profiled with two histograms: character counts by class, and word counts over its
language's most frequent short words. Each is compared with the language's reference distribution
by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint). Menus, symbol-heavy text, numeric
tables and keyword lists are far from prose on at least one. Everything runs as Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from optledger.llm.documents import (
    nest_rows_with_key,
    optional_column,
    row_key,
    text_or_empty,
)
from optledger.llm.stages import materialize, materialize_result
from optledger.operators.frames import with_computed_once
from optledger.operators.keyed import first_per_key, lacking_keys, join_lookup

# In Java regexes, whitespace is the space and the control characters from tab to carriage return.
_WORD = r"\S++"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
# On space-joined words, consumes one word per match and captures the n-gram starting at that word.
_NGRAM_PATTERN = rf"\G(?=({' '.join([_WORD] * _REPEAT_WINDOW)})){_WORD} "
_COMMON_WORD_CHARS = 4
# The histogram bins are the three `_CHAR_CLASS_PATTERNS`, then lowercase or caseless letters, whitespace, and other.
_PLAIN_LETTERS = r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CHAR_CLASS_PATTERNS = [
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?'"()¿¡、。，\p{Pd}\p{Pi}\p{Pf}]""",
]
_N_CHAR_CLASSES = len(_CHAR_CLASS_PATTERNS) + 3
# Subtracted from each class's count, so that a heading, a phone number or a key doesn't get a text rejected.
_CHAR_CLASS_ALLOWANCES = [24, 80, 0, 0, 0, 4]
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The distance checks apply only to texts with at least `min_chars_judged` characters or `min_words_judged`
    words, respectively, and their thresholds are widened to allow for sampling noise. A language
    has a reference only if at least `min_reference_texts` of its distinct texts pass the base rules.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.27
    min_chars_judged: int = 80
    min_words_judged: int = 50
    common_words: int = 16
    min_reference_texts: int = 10


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `lang`, the counts, `base_failed`, both distances, and `kept` for each row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words` (words covered by 5-grams that occur more than once).
    Null and empty texts fail the base rules. If `references` is omitted, it is computed from
    `documents`. A text whose `lang` is null, missing or has no reference gets null distances and is
    evaluated against the base rules only.
    """
    profiles = _compute_text_profiles(documents, rules)
    if references is None:
        references = materialize_result(
            documents.sparkSession, lambda: _aggregate_references(profiles, rules)
        )
    with_references = join_lookup(profiles, references, ["lang"]).withColumn(
        "short_words", split("short_words", " ")
    )
    short_words = col("short_words")
    common_word_counts = transform(
        "common_words",
        lambda word: (size(short_words) - size(array_remove(short_words, word))).cast(
            "long"
        ),
    )
    word_counts = _append_remainder_bin(col("hits"), col("n_words"))
    distances = {
        "char_distance": jensen_shannon_distance(
            col("char_counts"), col("char_reference")
        ),
        "word_distance": jensen_shannon_distance(word_counts, col("word_reference")),
    }
    is_char_outlier = _exceeds_distance_limit(
        "char_distance", _N_CHAR_CLASSES, rules.max_char_distance
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.common_words + 1, rules.max_word_distance
    )
    is_rejected = (
        col("base_failed")
        | is_char_outlier & (col("n_chars") >= rules.min_chars_judged)
        | is_word_outlier & (col("n_words") >= rules.min_words_judged)
    )
    return (
        with_computed_once(with_references, "hits", common_word_counts)
        .withColumns(distances)
        .select(
            "row_key.doc_id",
            "row_key",
            "lang",
            *_COUNT_COLUMNS,
            "base_failed",
            (~is_rejected).alias("kept"),
            *distances,
        )
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    join_keys = ["row_key", "lang"]

    def find_rejected_keys() -> DataFrame:
        return (
            evaluate_quality(documents, rules, references)
            .filter("NOT kept")
            .select(*join_keys)
            .distinct()
        )

    rejected_keys = materialize_result(documents.sparkSession, find_rejected_keys)
    rows = nest_rows_with_key(documents, optional_column(documents, "lang"))
    return lacking_keys(rows, rejected_keys, join_keys, nulls_equal=True).select(
        "row.*"
    )


def build_language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `char_reference`, `common_words` and `word_reference` per `lang`, e.g. from a trusted corpus.

    Uses all texts that pass the base rules. Exact and near duplicates count once, so that a heavily
    duplicated text doesn't dominate the reference. Each character class uses its median proportion
    across texts, which is more robust to low-quality outliers than the mean.
    """
    return _aggregate_references(_compute_text_profiles(documents, rules), rules)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms over the same bins; null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _compute_text_profiles(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-text statistics, materialized so that predicate pushdown doesn't re-evaluate these expressions."""
    words, n_words = col("words"), size("words")
    tokenized = (
        documents.select(row_key(), optional_column(documents, "lang"), text_or_empty())
        .withColumn("words", regexp_extract_all("text", lit(_WORD), 0))
        .withColumns(
            {
                "glued": array_join(words, ""),
                "lines": F.filter(
                    split("text", "\n"),
                    lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != "",
                ),
                "windows": regexp_extract_all(
                    array_join(words, " "), lit(_NGRAM_PATTERN), 1
                ),
            }
        )
        .withColumns(
            {
                "marks": regexp_replace("glued", _PLAIN_LETTERS, ""),
                "word_chars": length("glued"),
            }
        )
    )
    short_words = F.filter(words, lambda word: length(word) <= _COMMON_WORD_CHARS)
    text_stats = tokenized.select(
        "row_key",
        "lang",
        length("text").alias("n_chars"),
        n_words.cast("long").alias("n_words"),
        col("word_chars").cast("long"),
        regexp_count("marks", lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(col("windows")).alias("n_repeat_words"),
        array(
            *(regexp_count("marks", lit(pattern)) for pattern in _CHAR_CLASS_PATTERNS),
            col("word_chars") - length("marks"),
            length("text") - col("word_chars"),
        ).alias("char_counts"),
        lower(array_join(short_words, " ")).alias("short_words"),
        array_min(transform("windows", lambda ngram: xxhash64(ngram))).alias(
            "min_hash"
        ),
    )
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    raw_char_counts = _append_remainder_bin(col("char_counts"), col("n_chars"))
    char_counts = zip_with(
        raw_char_counts,
        lit(_CHAR_CLASS_ALLOWANCES),
        lambda count, allowance: greatest(count - allowance, lit(0)),
    )
    return materialize(
        text_stats.withColumns(
            {"base_failed": is_too_short | is_repetitive, "char_counts": char_counts}
        )
    ).rows


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. In text order, each then adds only the words not covered by the previous one.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return _array_sum(new_word_counts)

    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    n_repeated = _let(
        _let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        when(size(array_distinct(ngrams)) < size(ngrams), n_repeated)
        .otherwise(0)
        .cast("long")
    )


def _aggregate_references(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    valid_profiles = profiles.filter("NOT base_failed AND lang IS NOT NULL")
    # Near duplicates almost always have the same n-gram MinHash.
    deduplicated = first_per_key(valid_profiles, ["lang", "min_hash"], [col("row_key")])
    char_proportions = (
        F.round(col("char_counts")[i] / col("n_chars"), 3)
        for i in range(_N_CHAR_CLASSES)
    )
    lang_stats = deduplicated.groupBy("lang").agg(
        F.count("*").alias("n_texts"),
        F.sum("n_words").alias("n_words"),
        # An exact median stores a count per distinct value; rounding limits these to 1,001.
        array(*map(median, char_proportions)).alias("char_reference"),
    )
    word_counts = (
        deduplicated.select("lang", explode(split("short_words", " ")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    letters_first = ~col("word").rlike(r"^\p{L}")
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(letters_first, desc("count"), "word")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        col("rank") <= rules.common_words
    )
    top_words_by_lang = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    return (
        lang_stats.filter(col("n_texts") >= rules.min_reference_texts)
        .join(top_words_by_lang, "lang")
        .select(
            "lang",
            "char_reference",
            col("top.word").alias("common_words"),
            _append_remainder_bin(col("top.count"), col("n_words")).alias(
                "word_reference"
            ),
        )
    )


def _exceeds_distance_limit(distance_col: str, n_bins: int, limit: float) -> Column:
    """Check whether a distance exceeds its limit, allowing for sampling noise.

    A sample of n words has an expected divergence of about (n_bins - 1) / (8 n ln 2).
    """
    sampling_noise = try_divide(lit((n_bins - 1) / (8 * log(2))), "n_words")
    return coalesce(F.pow(distance_col, 2) > limit**2 + sampling_noise, lit(False))


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return concat(
        counts.cast("array<long>"), array((total - _array_sum(counts)).cast("long"))
    )


def _normalize_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return transform(array(value), body)[0]
