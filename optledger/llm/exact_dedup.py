"""Exact deduplication using block labeling (Karp, Miller and Rosenberg, 1972) instead of hash equality.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID (the `name` column). Adjacent IDs are paired and the pairs are assigned IDs in the same way,
level by level, until each text is reduced to a single ID. Two texts have the same final ID and
level if and only if they are equal.

Hashing is only used for bucketing. IDs come from comparing the values themselves, so they are
collision-free and independent of the input partitioning. The text bytes are shuffled once, and no
shuffled row holds more than one block. Everything runs as Spark SQL.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from optledger.llm.documents import select_unique_rows_by_key, row_key, text_or_empty
from optledger.llm.stages import materialize, materialize_result
from optledger.operators.frames import union_all
from optledger.operators.keyed import join_lookup

_BUCKETS = 1 << 22
# Skew threshold, as a multiple of the mean block count per bucket. At most 1 in 64 buckets can exceed it.
_CROWDING = 64
# Pads the last pair when a text has an odd number of IDs. Real IDs are always larger.
_PADDING_ID = 0


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_duplicate_groups(
    documents: DataFrame, compared: Column | None = None, *, block_bytes: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `kept` flag, with its duplicate group's `keep_id` and `group_size`.

    Rows are duplicates if they match on `compared`, which defaults to the ASCII-lowercased text.
    Null and empty texts form a single group. The row with the largest `doc_id` is retained, with
    nulls ordered lowest; if that row occurs more than once, exactly one occurrence is marked `kept`.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    compared = (
        lower_ascii(text_or_empty())
        if compared is None
        else coalesce(compared, lit(""))
    )
    content_ids = materialize_result(
        documents.sparkSession,
        lambda: _compute_content_ids(documents, compared, block_bytes),
    )
    sort_key = struct(
        col("row_key.doc_id").alias("doc_id"),
        col("row_key.text_hash").alias("tie"),
        "row_id",
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return join_lookup(content_ids, groups, ["level", "name"]).select(
        "row_key.doc_id",
        "row_key",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_id") == col("keeper.row_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, compared: Column | None = None
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, with all their original columns."""
    return select_unique_rows_by_key(
        documents, find_duplicate_groups(documents, compared).filter("kept")
    )


def _compute_content_ids(
    documents: DataFrame, compared: Column, block_bytes: int
) -> DataFrame:
    """Reduce each row to one ID (`name`) and return it with its `level`. `width` is a row's ID count at a level."""
    blocks, n_blocks, metrics = materialize(
        _split_into_blocks(documents, compared, block_bytes), widest=F.max("width")
    )
    levels = [materialize(_assign_block_ids(blocks, n_blocks)).rows]
    for _ in range(((metrics["widest"] or 1) - 1).bit_length()):
        levels.append(
            materialize(_assign_pair_ids(levels[-1].filter("width > 1"))).rows
        )
    return union_all(
        level_ids.filter("width = 1").select(
            "row_id", "row_key", lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )


def _split_into_blocks(
    documents: DataFrame, compared: Column, block_bytes: int
) -> DataFrame:
    row_id = monotonically_increasing_id().alias("row_id")
    rows = documents.select(row_id, row_key(), compared.cast("binary").alias("bytes"))
    block_count = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    exploded = rows.withColumn("position", explode(sequence(lit(0), block_count - 1)))
    return _with_hash_bucket(
        exploded.select(
            "row_id",
            "row_key",
            block_count.alias("width"),
            "position",
            block.alias("block"),
        ),
        ["block"],
    )


def _assign_block_ids(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Assign block IDs by rank. For skewed buckets, deduplicate before ranking and join the IDs back."""
    bucket_sizes = blocks.groupBy("bucket").count()
    skewed_buckets = broadcast(
        materialize(
            bucket_sizes.filter(col("count") > _CROWDING * max(1, n_blocks / _BUCKETS))
        ).rows
    )
    regular_blocks = blocks.join(skewed_buckets, "bucket", "left_anti")
    skewed_blocks = blocks.join(skewed_buckets, "bucket", "left_semi")
    skewed_block_ids = _assign_ids_by_rank(
        skewed_blocks.select("bucket", "block").distinct(), ["block"]
    )
    blocks_with_ids = [
        _assign_ids_by_rank(regular_blocks, ["block"]),
        join_lookup(skewed_blocks.drop("bucket"), skewed_block_ids, ["block"]),
    ]
    return union_all(blocks_with_ids).drop("block")


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    pair_cols = ["left", "right"]
    is_left = col("position") % 2 == 0
    next_level_cols = [
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ]
    pairs = names.groupBy("row_id", "row_key", *next_level_cols).agg(
        F.max(when(is_left, col("name")).otherwise(_PADDING_ID)).alias("left"),
        F.max(when(~is_left, col("name")).otherwise(_PADDING_ID)).alias("right"),
    )
    pair_ids = _assign_ids_by_rank(
        _with_hash_bucket(pairs.select(*pair_cols).distinct(), pair_cols), pair_cols
    )
    return join_lookup(pairs, pair_ids, pair_cols).drop(*pair_cols)


def _with_hash_bucket(rows: DataFrame, value: Sequence[str]) -> DataFrame:
    return rows.withColumn("bucket", pmod(xxhash64(*value), lit(_BUCKETS)))


def _assign_ids_by_rank(rows: DataFrame, value: Sequence[str]) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(*value))
    return rows.withColumn("name", rank.cast("long") * _BUCKETS + col("bucket")).drop(
        "bucket"
    )
