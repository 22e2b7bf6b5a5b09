"""Secret scanning that uses ownership counts to distinguish real credentials from examples.

Regexes find candidates, and the distinct repositories and owners of each candidate's hash are then
counted across the corpus. A value shared by many unrelated owners is assumed to come from
documentation; a high-entropy value with a single owner is probably live. Findings never include
the plaintext value. Everything runs as Spark SQL.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from optledger.llm.documents import (
    nest_rows_with_key,
    optional_column,
    row_key,
    text_or_empty,
)
from optledger.llm.stages import materialize
from optledger.operators.keyed import join_lookup

LIVE = "live"
SHARED = "shared"
PLACEHOLDER = "placeholder"
EXAMPLE = "example"
REDACTION_MARKER = "[SECRET]"

# Token prefixes of well-known services. The first-letter lookahead is only a performance optimization.
_VENDOR_PREFIX = r"(?=[gxsrAe])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ[\w-]{8,512}\.eyJ)"
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx"
)
# Random strings often switch from lowercase to uppercase, or between letters and digits; names and paths rarely do.
_CLASS_CHANGE = r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of `lead` followed by `value`.

    A match's value must have at least `min_chars` characters and at least `min_changes` character class
    transitions per character. A `base` detector's matches are reported regardless of their verdict.
    """

    kind: str
    value: str
    lead: str = ""
    min_chars: int = 1
    min_changes: float = 0.0
    base: bool = False

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


DETECTORS = (
    Detector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_chars=8,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    Detector("vendor", _VENDOR_PREFIX + r"[\w.-]{15,}\w"),
    Detector("url", r"[^\s/@]{6,128}(?=@)", lead=r"://[^\s/:@]{1,64}:"),
    Detector(
        "pem", r"[A-Za-z0-9+/=\s]{64,}", lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    ),
    Detector(
        "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}", min_changes=0.3
    ),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The repository and owner column names, and the thresholds for classifying secrets.

    A value with at least `example_owners` owners and `example_repositories` repositories is an `example`.
    Otherwise it is a `placeholder` if it contains a placeholder word or has under `min_entropy` bits per
    character. Any remaining value is `live` if it has one owner and `shared` if it has several. Nulls or
    a missing column count as a single unknown owner or repository.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding. Null or empty texts have none; rows with the same id and text share findings.

    A finding has `doc_id`, `row_key`, its detector's `kind`, `rank` and `base`, the `start`,
    `value_start` and `end` of the match (zero-based code point offsets, end exclusive), `secret_sha256`,
    `n_repositories`, `n_owners` and `verdict`. Matches from non-base detectors are reported only if
    they are live or shared and no earlier detector has found the same value.
    """
    candidates = materialize(_find_candidates(documents, ownership)).rows
    ownership_counts = candidates.groupBy("secret_sha256").agg(
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
        count_distinct(struct("owner")).alias("n_owners"),
    )
    has_many_owners = col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(~col("looks_live"), PLACEHOLDER)
        .when(col("n_owners") == 1, LIVE)
    )
    spans = candidates.drop("owner", "repository").distinct()
    is_first = col("rank") == F.min("rank").over(Window.partitionBy("row_key", "end"))
    with_counts = join_lookup(
        spans.withColumn("is_first", is_first), ownership_counts, ["secret_sha256"]
    )
    return (
        with_counts.withColumns(
            {"doc_id": col("row_key.doc_id"), "verdict": verdict.otherwise(SHARED)}
        )
        .filter(col("base") | col("is_first") & col("verdict").isin(LIVE, SHARED))
        .drop("is_first", "looks_live")
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    *,
    exempt_verdicts: Collection[str] = (EXAMPLE,),
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each detected secret with `marker`, unless its verdict is in `exempt_verdicts`.

    All rows and columns are preserved. Overlapping secrets are merged into one marker. Null texts
    and texts with nothing to redact are unchanged.
    """
    findings = find_secrets(documents, ownership).filter(
        ~col("verdict").isin(*exempt_verdicts)
    )
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = findings.withColumn(
        "gap_start", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    gap_span = expr(
        "if(gap_start <= value_start, struct(gap_start, value_start AS gap_end), NULL)"
    )
    edits = gaps.groupBy("row_key").agg(
        sort_array(collect_list(gap_span)).alias("gaps"), F.max("end").alias("tail")
    )

    text = col("row.text")
    gap_texts = transform(
        "gaps",
        lambda gap: substr(
            text, gap["gap_start"] + 1, gap["gap_end"] - gap["gap_start"]
        ),
    )
    redacted = array_join(
        concat(gap_texts, array(substr(text, col("tail") + 1))), marker
    )
    with_edits = join_lookup(
        nest_rows_with_key(documents), materialize(edits).rows, ["row_key"]
    )
    return with_edits.select(
        col("row").withField("text", coalesce(redacted, text)).alias("row")
    ).select("row.*")


def _find_candidates(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Find candidate secrets and their offsets.

    Spark's regex functions don't return match offsets, so they are computed as a running sum of gap and match lengths.
    """
    ownership_names = {"repository": ownership.repository, "owner": ownership.owner}
    ownership_cols = (
        optional_column(documents, name).alias(alias)
        for alias, name in ownership_names.items()
    )
    texts = documents.select(row_key(), *ownership_cols, text_or_empty())
    with_matches = texts.withColumns(
        {
            detector.kind: regexp_extract_all("text", lit(detector.pattern), 0)
            for detector in DETECTORS
        }
    )
    per_detector = with_matches.select(
        "row_key",
        *ownership_names,
        inline(
            array(
                *(
                    _find_matches(*ranked_detector)
                    for ranked_detector in enumerate(DETECTORS)
                )
            )
        ),
    )
    matches = (
        per_detector.select("*", posexplode("matches").alias("number", "match"))
        .drop("matches")
        .distinct()
    )

    cumulative_window = (
        Window.partitionBy("row_key", *ownership_names, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end",
        F.sum(col("match.gap") + col("match.length"))
        .over(cumulative_window)
        .cast("int"),
    )
    value = col("match.value")
    has_enough_transitions = regexp_count(value, lit(_CLASS_CHANGE)) >= col(
        "min_changes"
    ) * length(value)
    return with_offsets.filter(
        has_enough_transitions & (length(value) >= col("min_chars"))
    ).select(
        "row_key",
        *ownership_names,
        "kind",
        "rank",
        "base",
        (col("end") - col("match.length")).alias("start"),
        (col("end") - length(value)).alias("value_start"),
        "end",
        sha2(value, 256).alias("secret_sha256"),
        (
            (_entropy(value) >= ownership.min_entropy)
            & ~value.rlike(_PLACEHOLDER_WORDS)
        ).alias("looks_live"),
    )


def _find_matches(rank: int, detector: Detector) -> Column:
    """Build a struct of a detector's settings and `matches`. A text with no matches is scanned only once."""
    pattern = lit(detector.pattern)
    raw_matches = col(detector.kind)
    match_details = arrays_zip(
        transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        transform(raw_matches, lambda match: length(match)).alias("length"),
        regexp_extract_all("text", pattern, 1).alias("value"),
    )
    settings = (
        lit(getattr(detector, name)).alias(name)
        for name in ("kind", "base", "min_chars", "min_changes")
    )
    matches = when(size(raw_matches) > 0, F.slice(match_details, 1, size(raw_matches)))
    return struct(lit(rank).alias("rank"), *settings, matches.alias("matches"))


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""
    distinct_chars = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(value, char)) / length(value)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
