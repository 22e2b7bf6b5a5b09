"""Bitmap-encoded sets, compact enough to broadcast with many millions of members."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
)

WORDS_PER_ROW = 64
# This many rows produce a broadcast table of about 150 MB.
MAX_BROADCAST_ROWS = 240_000


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


@dataclass(frozen=True)
class BitmapPosition:
    """A row's position in a bitmap: the set ID (`group`), word index (`word`) and bits in that word (`mask`)."""

    group: Column
    word: Column
    mask: Column

    def bitmap(self, df: DataFrame) -> DataFrame:
        """Build a bitmap of all rows in chunks of `WORDS_PER_ROW` words, omitting empty chunks."""
        words = df.groupBy(
            self.group.alias("_group"),
            self._stretch.alias("_stretch"),
            self._slot.alias("_slot"),
        )
        chunks = words.agg(bit_or(self.mask).alias("_word")).groupBy(
            "_group", "_stretch"
        )
        sparse = chunks.agg(
            map_from_entries(collect_list(struct("_slot", "_word"))).alias("_words")
        )
        dense_sql = f"transform(sequence(0, {WORDS_PER_ROW - 1}), slot -> coalesce(try_element_at(_words, slot), 0L))"
        return sparse.withColumn("_words", expr(dense_sql))

    def are_set(self) -> Column:
        """Return a join condition that matches when all of a row's bits are set in the `bitmap`."""
        same_chunk = (self.group == col("_group")) & (self._stretch == col("_stretch"))
        return same_chunk & (
            get("_words", self._slot).bitwiseAND(self.mask) == self.mask
        )

    @property
    def _stretch(self) -> Column:
        return call_function("div", self.word, lit(WORDS_PER_ROW))

    @property
    def _slot(self) -> Column:
        return (self.word % WORDS_PER_ROW).cast("int")
