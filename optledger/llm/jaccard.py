"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into fragments, and each shingle set into one segment per
fragment. A pair's overlap is counted per fragment, and the partial counts are then summed.
Candidate pairs are pruned by filters that produce no false negatives:

1. Identical texts are deduplicated.
2. A text is pruned if its leading fragments alone contain too many shingles unique to it to meet
   the threshold. The other fragments are shuffled only for the remaining texts.
3. Similar texts must share one of their rarest shingles (prefix filter), early enough for the rest to
   reach the threshold (positional filter; Xiao et al., 2008). Boilerplate therefore generates no candidates.

Shingles are compared by 63-bit hash, so the collision probability for two 10,000-word texts is 1e-11.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    unhex,
    when,
)

from optledger.llm.documents import select_unique_rows_by_key, row_key, text_or_empty
from optledger.llm.shingles import FRAGMENTS, with_segments
from optledger.llm.stages import materialize, materialize_result
from optledger.operators.components import connected_components
from optledger.operators.keyed import first_per_key, join_lookup
from optledger.storage.scratch import Materialized

# The prefilter's fragments cover this multiple of the unmatched fraction that the threshold allows.
_SCREEN_MARGIN = 1.6
# Ratio between consecutive size bucket boundaries. Texts in the same bucket share a pivot.
_SIZE_BUCKET_RATIO = 1.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have at least `percent`% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word, and a percentage from 1 to 100"
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest `doc_id` in the connected component, with null IDs sorted last. Only one
    occurrence of that row is kept. A text with no words never matches, not even its exact duplicates.
    Grouping is exact, but a near-duplicate group needs only about one comparison per member.
    """

    def assign_groups() -> DataFrame:
        index = _CorpusIndex(documents, config)
        grouped = _with_group(index.members(), _cluster_texts(index))
        return grouped.withColumn(
            "group", when(col("size") > 0, col("group")).otherwise(col("row_id"))
        )

    rows = materialize_result(documents.sparkSession, assign_groups)
    sort_order = [
        col("row_key.doc_id").asc_nulls_last(),
        col("row_key.text_hash"),
        col("row_id"),
    ]
    representatives = first_per_key(rows, ["group"], sort_order)
    representatives = representatives.selectExpr(
        "group", "row_key.doc_id AS component_id", "row_id AS first"
    )
    return join_lookup(rows, representatives, ["group"]).selectExpr(
        "row_key.doc_id",
        "row_key",
        "size AS n_shingles",
        "component_id",
        "row_id = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one document per near-duplicate group, with all original columns."""
    return select_unique_rows_by_key(
        documents, find_near_duplicate_groups(documents, config).filter("kept")
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to texts.

    The pairs have `text_id` < `other_text_id`, `overlap` and `jaccard`; the mapping has `doc_id` and
    `text_id`. The pair count is quadratic in the group size, a cost that `find_near_duplicate_groups` avoids.
    """
    index = _CorpusIndex(documents, config)
    candidates = index.signatures.join(_with_other_prefix(index.signatures), "shingle")
    similar_pairs = index.links_among(candidates.filter(_passes_size_filter())).rows
    return similar_pairs, index.members().select("row_key.doc_id", "text_id")


class _CorpusIndex:
    """Materialized segments and signatures of the distinct texts that may have a match."""

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        self._percent = config.percent
        texts = documents.select(
            row_key(),
            unhex(sha2(text_or_empty(), 256)).alias("digest"),
            text_or_empty(),
        )
        n_prefilter_fragments = min(
            FRAGMENTS,
            max(1, ceil(_SCREEN_MARGIN * FRAGMENTS * (100 - self._percent) / 100)),
        )
        leading_segments = with_segments(
            texts, config.shingle_words, n_prefilter_fragments
        )
        self._rows = materialize(
            leading_segments.withColumn("row_id", monotonically_increasing_id())
        ).rows

        distinct_texts = first_per_key(
            texts.drop("row_key"), ["digest"], [col("digest")]
        )
        candidate_texts = distinct_texts.join(
            materialize(self._screen()).rows, "digest"
        ).select("text_id", "text")
        shingle_sets = with_segments(candidate_texts, config.shingle_words)
        segments = shingle_sets.select(
            "text_id", "size", posexplode("segments").alias("fragment", "segment")
        )
        self._segments = materialize(segments.filter(size("segment") > 0)).rows
        self.signatures, self.n_signatures, _ = materialize(self._sign())

    def members(self) -> DataFrame:
        """Return every input row with its `text_id`, the smallest `row_id` among rows with identical text."""
        text_ids = self._rows.groupBy("digest").agg(F.min("row_id").alias("text_id"))
        return join_lookup(self._rows.drop("segments"), text_ids, ["digest"]).drop(
            "digest"
        )

    def links_among(self, candidates: DataFrame) -> Materialized:
        """Return the candidate pairs (`text_id`, `other_text_id`) whose total overlap meets the Jaccard threshold."""
        id_columns = ["text_id", "other_text_id"]
        pairs = candidates.select(
            least(*id_columns).alias(id_columns[0]),
            greatest(*id_columns).alias(id_columns[1]),
        )
        partial_overlaps = (
            pairs.filter("text_id <> other_text_id")
            .distinct()
            .join(self._segments, "text_id")
            .join(
                _with_other_prefix(self._segments, shared="fragment"),
                ["other_text_id", "fragment"],
            )
            .withColumn("overlap", size(array_intersect("segment", "other_segment")))
        )
        total_overlaps = partial_overlaps.groupBy(
            *id_columns, "size", "other_size"
        ).agg(F.sum("overlap").alias("overlap"))
        overlap = col("overlap")
        union_size = col("size") + col("other_size") - col("overlap")
        matches = total_overlaps.filter(100 * overlap >= self._percent * union_size)
        return materialize(
            matches.select(
                *id_columns, "overlap", (overlap / union_size).alias("jaccard")
            )
        )

    def _screen(self) -> DataFrame:
        """Prefilter texts on their leading fragments, returning the `digest` and `text_id` of those that pass."""
        texts = first_per_key(
            self._rows.filter("size > 0"), ["digest"], [col("row_id")]
        )
        texts = texts.withColumnRenamed("row_id", "text_id")
        postings = texts.select(
            "text_id", explode(flatten("segments")).alias("shingle")
        )
        doc_frequencies = postings.groupBy("shingle").agg(
            F.min("text_id").alias("text_id"), count("*").alias("holders")
        )
        unmatched_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("text_id")
            .agg(count("*").alias("unmatched"))
        )
        max_overlap = col("size") - coalesce("unmatched", lit(0))
        texts_with_counts = texts.join(unmatched_counts, "text_id", "left")
        return texts_with_counts.filter(
            100 * max_overlap >= self._percent * col("size")
        ).select("digest", "text_id")

    def _sign(self) -> DataFrame:
        """Build prefix signatures: each `shingle` that could be the rarest one a text shares with a match.

        `remaining` counts the text's shingles from that one onward, an upper bound on the overlap.
        `reach` is the resulting upper bound on the other text's size.
        """
        postings = self._segments.select(
            "text_id", "size", explode("segment").alias("shingle")
        )
        shared_shingles = materialize(
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        ).rows
        frequency_window = Window.partitionBy("text_id").orderBy(
            desc("holders"), desc("shingle")
        )
        remaining = row_number().over(frequency_window).cast("long")
        ranked = postings.join(shared_shingles, "shingle").withColumn(
            "remaining", remaining
        )
        max_other_size = expr(
            f"remaining * {100 + self._percent} div {self._percent} - size"
        )
        prefixes = ranked.filter(100 * col("remaining") >= self._percent * col("size"))
        return prefixes.select(
            "shingle", "text_id", "size", max_other_size.alias("reach")
        )


def _cluster_texts(index: _CorpusIndex) -> DataFrame:
    """Assign a `group` to each matched `text_id`, skipping comparisons between already connected texts.

    Texts are first compared with a few pivots, which connects most near duplicates. The remaining candidates
    are group pairs that share a signature and pass the size filter. Large groups are first compared using one
    representative each. Finally, all members of candidate groups are compared, so no match is missed.
    """
    edges = index.links_among(_pivot_pairs(index.signatures)).rows
    while True:
        groups = _find_components(edges)
        members = _with_group(index.signatures, groups)
        group_pairs, n_group_pairs, metrics = materialize(
            _find_candidate_group_pairs(members), pairs=F.sum(col("n") * col("other_n"))
        )
        if n_group_pairs == 0:
            return groups
        if metrics["pairs"] <= index.n_signatures:
            break
        new_edges = index.links_among(
            group_pairs.selectExpr("best AS text_id", "other_best AS other_text_id")
        )
        if new_edges.size == 0:
            break
        edges = edges.unionByName(new_edges.rows)

    new_edges = index.links_among(_find_candidate_member_pairs(group_pairs, members))
    return (
        _find_components(edges.unionByName(new_edges.rows))
        if new_edges.size
        else groups
    )


def _pivot_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each text with the pivot (most representative text) of each size bucket for its signature shingles."""
    bucketed = signatures.withColumn(
        "size_class", floor(log(_SIZE_BUCKET_RATIO, "size"))
    )
    pivots = first_per_key(
        bucketed, ["shingle", "size_class"], [_pivot_score().desc(), col("text_id")]
    )
    return signatures.join(_with_other_prefix(pivots), "shingle").filter(
        _passes_size_filter()
    )


def _find_candidate_group_pairs(members: DataFrame) -> DataFrame:
    """Return pairs of groups whose members may match, aggregating each group to one row per signature."""
    group_stats = members.groupBy("shingle", "group").agg(
        count("*").cast("double").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        max_by("text_id", _pivot_score()).alias("best"),
    )
    # The smaller text in a match always has size <= reach, so one side can be filtered before the join.
    candidates = group_stats.filter("size <= reach").join(
        _with_other_prefix(group_stats), "shingle"
    )
    return candidates.filter(
        _passes_size_filter()
        & expr("size < other_size OR size = other_size AND group < other_group")
    )


def _find_candidate_member_pairs(
    group_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand candidate group pairs into the member pairs that pass the size filter.

    Members with the same `size` and `reach` give the same result, so they are filtered as one class.
    This avoids checking an outside text against every member of a large group.
    """
    member_classes = members.drop("text_id").distinct()
    class_pairs = (
        group_pairs.select("shingle", "group", "other_group")
        .join(member_classes, ["shingle", "group"])
        .join(_with_other_prefix(member_classes), ["shingle", "other_group"])
        .filter(_passes_size_filter())
    )
    return class_pairs.join(members, member_classes.columns).join(
        _with_other_prefix(members), _with_other_prefix(member_classes).columns
    )


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("text_id AS node", "other_text_id AS neighbour")
    )
    return materialize(
        components.selectExpr("node AS text_id", "component AS group")
    ).rows


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "text_id", "left").withColumn(
        "group", coalesce("group", "text_id")
    )


def _with_other_prefix(rows: DataFrame, shared: str = "shingle") -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name != shared}
    )


def _passes_size_filter() -> Column:
    return expr("other_size <= reach AND size <= other_reach")


def _pivot_score() -> Column:
    """Score pivots, favoring the text with the smallest fraction of rarer shingles (e.g. an unedited original)."""
    return col("reach") / col("size")
