"""Strategies for merging a batch into a stored table. All of them allow the batch to add columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from optledger.operators.contract import extend
from optledger.operators.keyed import first_per_key, split_by_keys
from optledger.storage.scratch import Materialized, keep

# Takes stored rows and a batch, and returns the rows that replace those stored rows.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def union_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch to the stored rows, rejecting type changes that a plain union would silently coerce."""
    return stored.unionByName(extend(batch, stored.schema), allowMissingColumns=True)


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Update matching keys and insert the rest of the batch.

    All stored rows for a matching key are replaced by that key's first batch row in `order`, even
    if it is older. Unmatched batch rows are inserted as is, including duplicates. Keys containing
    a null never match.
    """
    combined = union_batch(stored, batch.withColumn("_in_batch", lit(True)))
    shared_keys = _materialize_shared_keys(stored, batch, key)
    matched, unmatched = split_by_keys(
        combined, shared_keys.rows, key, shared_keys.size
    )
    return unmatched.unionByName(
        first_per_key(matched.filter("_in_batch"), key, order)
    ).drop("_in_batch")


def keep_first(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate across both inputs, keeping each key's first row in `order` regardless of batch arrival order.

    Rows whose key contains a null never match and are always retained.
    """
    combined = union_batch(stored, batch)
    key_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    return first_per_key(combined.filter(key_not_null), key, order).unionByName(
        combined.filter(~key_not_null)
    )


def replace_keys(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete the stored rows for every key in the batch, then insert the whole batch.

    Keys containing a null never match.
    """
    shared_keys = _materialize_shared_keys(stored, batch, key)
    return union_batch(
        split_by_keys(stored, shared_keys.rows, key, shared_keys.size).lacking, batch
    )


def _materialize_shared_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> Materialized:
    """Materialize the keys present in both inputs, reading only the key columns."""
    tagged_keys = stored.selectExpr(*key, "false AS _in_batch").union(
        batch.selectExpr(*key, "true")
    )
    key_flags = tagged_keys.groupBy(*key).agg(
        (F.min("_in_batch") != F.max("_in_batch")).alias("_shared")
    )
    return keep(key_flags.filter("_shared").select(*key).dropna())
