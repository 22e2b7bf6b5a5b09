"""Skew-resistant joins, filters and deduplication by key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from optledger.operators.bitmap import (
    MAX_BROADCAST_ROWS,
    WORDS_PER_ROW,
    BitmapPosition,
    bit_mask,
)
from optledger.operators.frames import with_computed_once
from optledger.storage.scratch import keep

# Five million 64-bit hashes produce a broadcast table of under 250 MB.
MAX_BROADCAST_HASHES = 5_000_000
# Larger key sets are packed into a Bloom filter, which costs a small shuffle but uses far less memory.
MAX_UNPACKED_KEYS = 200_000
_PACKING_GAIN = 32
# These give the Bloom filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
_MAX_BROADCAST_FALSE_POSITIVES = 1_000_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Nulls in the key compare equal.

    Spark plans this as a window group limit, which also runs before the shuffle: each task emits
    at most one row per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def materialize_distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys so that joins have accurate size statistics and broadcast them if they fit."""
    return keep(rows.select(*key).distinct()).rows


def having_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], *, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose key is in the distinct `keys` (left semi join)."""
    return _join_unique(rows, keys.select(*key), key, "left_semi", nulls_equal)


def lacking_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], *, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose key is not in the distinct `keys` (left anti join)."""
    return _join_unique(rows, keys.select(*key), key, "left_anti", nulls_equal)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], *, nulls_equal: bool = False
) -> DataFrame:
    """Left join the non-key columns of `lookup`, which must have one row per key."""
    return _join_unique(rows, lookup, key, "left", nulls_equal)


def _join_unique(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join to an aggregate while letting adaptive query execution split skewed partitions of `rows`.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and it does
    not reshuffle a side that was just grouped by the join key. Also joining on the key's hash
    forces a shuffle on that side and gives the sort a cheap leading column.
    """
    aliases = {name: f"_other_{name}" for name in key}
    equality_op = "<=>" if nulls_equal else "="
    same_hash = xxhash64(*key) == xxhash64(*aliases.values())
    same_key = expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in aliases.items()
        )
    )
    return rows.join(
        lookup.withColumnsRenamed(aliases), same_hash & same_key, how
    ).drop(*aliases.values())


def hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the 64-bit hash of each row's key, in the format `KeyFilter` expects."""
    return rows.select(xxhash64(*key).alias("_key_hash"))


@dataclass(frozen=True)
class KeyFilter:
    """An approximate key filter that finds the rows a small change may affect, without a shuffle.

    Only hashes are broadcast, so the size is independent of key length. A false positive just
    passes an extra row to the exact operator downstream. Large hash sets are packed into a Bloom
    filter of `words` 64-bit words, where false positives are common.
    """

    key: Sequence[str]
    hashes: DataFrame
    words: int = 0

    @classmethod
    def of(
        cls, key: Sequence[str], hashes: DataFrame, count: int
    ) -> "KeyFilter | None":
        """Build a filter of `count` hashes, using a Bloom filter for large sets. Return None if still too large."""
        if count <= MAX_UNPACKED_KEYS:
            return cls.if_small(key, hashes, count)
        if count > MAX_BROADCAST_HASHES * _PACKING_GAIN:
            return None
        num_words = min(count // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS * WORDS_PER_ROW)
        return cls(key, _hash_bits(num_words).bitmap(hashes), num_words)

    @classmethod
    def if_small(
        cls, key: Sequence[str], hashes: DataFrame, count: int
    ) -> "KeyFilter | None":
        """Build a filter of `count` unpacked hashes, or return None if there are too many to broadcast."""
        return cls(key, broadcast(hashes)) if count <= MAX_BROADCAST_HASHES else None

    def touched(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key matches the filter, including false positives."""
        return self._join(rows, "left_semi")

    def untouched(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `touched` excludes."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if not self.words:
            return rows.join(self.hashes, xxhash64(*self.key) == col("_key_hash"), how)
        hashed = with_computed_once(rows, "_key_hash", xxhash64(*self.key))
        return hashed.join(
            broadcast(self.hashes), _hash_bits(self.words).are_set(), how
        ).drop("_key_hash")


def _hash_bits(num_words: int) -> BitmapPosition:
    """Map a key hash to its Bloom filter position.

    The low bits select the bits within a word, six per position; the remaining bits select the word.
    """
    key_hash = col("_key_hash")
    mask = bit_mask(key_hash)
    for i in range(1, _BITS_PER_KEY):
        mask = mask.bitwiseOR(bit_mask(shiftright(key_hash, 6 * i)))
    return BitmapPosition(
        lit(0), shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, mask
    )


def narrowed_to(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Prefilter to rows that may match one of the `count` `keys`, so that an exact join shuffles less data."""
    key_filter = KeyFilter.of(key, hash_keys(keys, key), count)
    return key_filter.touched(rows) if key_filter else rows


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, to be confirmed by an exact count.

    Key hashes are shuffled and counted eagerly. If any hash repeats, the input is scanned again,
    so this is best used where no duplicates are expected.
    """
    duplicate_hashes = keep(
        hash_keys(rows, key)
        .groupBy("_key_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_hashes.size == 0:
        return rows.filter("false")
    key_filter = KeyFilter.of(key, duplicate_hashes.rows, duplicate_hashes.size)
    return key_filter.touched(rows) if key_filter else rows


class KeySplit(NamedTuple):
    """The rows that match a set of keys (`having`) and those that do not (`lacking`)."""

    having: DataFrame
    lacking: DataFrame


def split_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    count: int,
    *,
    nulls_equal: bool = False,
) -> KeySplit:
    """Split rows by exact key membership in `keys`, which has `count` rows and may contain duplicates.

    Only key columns are shuffled: an approximate filter selects candidates, and its few false
    positives are materialized and moved to the unmatched side.
    """
    keys = keys.select(*key) if nulls_equal else keys.select(*key).dropna()
    key_filter = KeyFilter.of(key, hash_keys(keys, key), count)
    if key_filter is None or not key_filter.words:
        return _split_by_join(
            rows, broadcast(keys) if key_filter else keys.distinct(), key, nulls_equal
        )
    key_filter = replace(key_filter, hashes=keep(key_filter.hashes).rows)
    candidates = key_filter.touched(rows)
    tagged_keys = candidates.selectExpr(*key, "true AS _stray").union(
        keys.selectExpr(*key, "false")
    )
    false_pos = keep(
        tagged_keys.groupBy(*key).agg(F.min("_stray").alias("_stray")).filter("_stray")
    )
    false_pos_keys = (
        broadcast(false_pos.rows)
        if false_pos.size <= _MAX_BROADCAST_FALSE_POSITIVES
        else false_pos.rows
    )
    false_pos_rows, matched = _split_by_join(
        candidates, false_pos_keys, key, nulls_equal=True
    )
    return KeySplit(matched, key_filter.untouched(rows).unionByName(false_pos_rows))


def _split_by_join(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], nulls_equal: bool
) -> KeySplit:
    return KeySplit(
        *(
            join_fn(rows, keys, key, nulls_equal=nulls_equal)
            for join_fn in (having_keys, lacking_keys)
        )
    )
