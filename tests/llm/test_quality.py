"""Tests for the quality filters. The low-quality documents are synthetic."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit

from optledger.llm.documents import read_documents
from optledger.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import values

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = [(seed, generate_text(seed, 12 + 9 * seed)) for seed in range(60)]
LOW_QUALITY_DOCS = {
    101: generate_text(101, 60).replace(" ", " | "),
    102: generate_text(102, 60).replace(" ", "### "),
    103: generate_text(103, 60).upper(),
    104: " ".join(str(number * 7919) for number in range(60)),
    105: " ".join(word for word in generate_text(105, 300).split() if len(word) > 5),
}


def expected_counts(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_metrics_match_python_reference(odd):
    quality_df = evaluate_quality(odd)
    assert to_multiset(quality_df.select(METRIC_COLUMNS)) == Counter(
        expected_counts(*row) for row in EDGE_CASE_ROWS
    )
    assert quality_df.where(
        "kept = base_failed"
    ).isEmpty(), "without a reference, the base rules decide"
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(quality_df))


def test_metrics_for_overlapping_repeats_and_blank_lines_match_python_reference(spark):
    rng, fragments = Random(0), ["a ", "a ", "b ", "b\n", "<# ", "\r\n", "\n", "🙂\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 70)))
        for doc_id in range(300)
    ]
    assert to_multiset(
        evaluate_quality(make_corpus(spark, rows)).select(METRIC_COLUMNS)
    ) == Counter(expected_counts(*row) for row in rows)


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == [0, 1, pytest.approx(0.5579, abs=1e-4), None]


def test_drops_low_quality_documents_even_when_their_near_duplicates_dominate_corpus(
    spark,
):
    near_duplicates = [(1000 + i, f"{LOW_QUALITY_DOCS[102]} {i}") for i in range(300)]
    documents_df = with_conflicting_columns(
        make_corpus(
            spark,
            [
                *CLEAN_DOCS,
                CLEAN_DOCS[0],
                *LOW_QUALITY_DOCS.items(),
                *near_duplicates,
                (99, None),
            ],
        )
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns and values(
        filtered_df, "doc_id"
    ) == [0, *range(60)]


def test_reference_check_keeps_short_texts_and_unknown_languages(spark):
    rows = [
        (1, "1 2 3 4 5 6 7 8 9 10"),
        (2, LOW_QUALITY_DOCS[104], "xx"),
        (3, LOW_QUALITY_DOCS[104], None),
        (4, LOW_QUALITY_DOCS[104]),
    ]
    quality_df = evaluate_quality(
        make_corpus(spark, rows),
        references=build_language_references(make_corpus(spark, CLEAN_DOCS)),
    )
    assert values(quality_df.where("kept"), "doc_id") == [1, 2, 3]


def test_quality_filter_agrees_with_labels(spark, data_root):
    location = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{location}/labels.parquet")
    labelled_df = evaluate_quality(read_documents(spark, location)).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.2


def test_empty_corpus_without_lang_column_returns_no_rows(nothing):
    assert evaluate_quality(nothing.drop("lang")).count() == 0
