"""Data quality rules: row-level predicates and table-level queries that identify invalid data."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit, when

from optledger.functions.consent import is_valid_phone, is_valid_email
from optledger.functions.text import is_blank
from optledger.model import BUSINESS_KEY, EMAIL, PHONE_CHANNELS
from optledger.operators.keyed import (
    lacking_keys,
    join_lookup,
    find_duplicate_candidates,
)
from optledger.storage.scratch import keep


def is_unlisted(column: str, allowed: Collection[str]) -> Column:
    """Match values that are not in `allowed`. Nulls pass, since a not-null check reports them."""
    return ~col(column).isin(*allowed)


def is_malformed_phone() -> Column:
    """Match phone-channel rows whose key is not 10 or 11 digits."""
    return col("channel").isin(*PHONE_CHANNELS) & ~is_valid_phone("object_key")


def is_malformed_contact() -> Column:
    """Match malformed phone or email keys. Stricter than the serving view, which validates phones by length only."""
    return is_malformed_phone() | (
        (col("channel") == EMAIL) & ~is_valid_email("object_key")
    )


def ends_before_start() -> Column:
    """Match consents that end strictly before they start. Offer-bound consents start and end at the same time."""
    return col("consent_end_date") < col("consent_start_date")


def lacks_group() -> Column:
    """Match active rows with a blank consumer group."""
    return col("active") & is_blank("consumer_group")


def find_invalid_values(
    rows: DataFrame, allowed: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count rows per column and disallowed value in a single scan."""
    invalid_exprs = [
        when(is_unlisted(name, values), col(name)).alias(name)
        for name, values in allowed.items()
    ]
    invalid_df = rows.unpivot([], invalid_exprs, "column_name", "bad_value").filter(
        "bad_value IS NOT NULL"
    )
    return invalid_df.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with their row counts. Nulls are treated as equal."""
    return (
        rows.groupBy(*key)
        .agg(count("*").alias(count_column))
        .filter(col(count_column) > 1)
    )


def find_duplicate_active_keys(target: DataFrame) -> DataFrame:
    """Return business keys with multiple active rows. A valid target has none, which key hashes alone can confirm."""
    candidates_df = find_duplicate_candidates(
        target.filter("active").select(*BUSINESS_KEY), BUSINESS_KEY
    )
    return find_duplicate_keys(candidates_df, BUSINESS_KEY, "active_rows")


def find_served_duplicates(view: DataFrame) -> DataFrame:
    """Return contacts duplicated in the serving view for the same channel, source and start date."""
    return find_duplicate_keys(
        view, ["object_key", "channel", "source_description", "consent_start_date"]
    )


def unregistered(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rows whose non-null source ID is not in the registry."""
    return lacking_keys(
        rows.filter("source_system_id IS NOT NULL"),
        broadcast(registry),
        ["source_system_id"],
    )


def silent_sources(target: DataFrame, registry: DataFrame) -> DataFrame:
    """Return active registered sources that have no rows in the target."""
    active_sources_df = registry.filter("is_active").select(
        "source_system_id", "source_description"
    )
    return lacking_keys(
        active_sources_df,
        target.select("source_system_id").distinct(),
        ["source_system_id"],
    )


def flag_duplicate_active_keys(target: DataFrame, flag_column: str) -> DataFrame:
    """Flag active rows that share a business key. The target rows are not shuffled as long as such keys are few."""
    joined_df = join_lookup(
        target,
        keep(find_duplicate_active_keys(target)).rows,
        BUSINESS_KEY,
        nulls_equal=True,
    )
    return joined_df.withColumn(
        flag_column, col("active") & isnotnull("active_rows")
    ).drop("active_rows")


def flag_unregistered(
    rows: DataFrame, registry: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose non-null source ID is not in the registry, matching `unregistered`."""
    registered_df = (
        registry.select("source_system_id")
        .distinct()
        .withColumn(flag_column, lit(False))
    )
    joined_df = join_lookup(rows, registered_df, ["source_system_id"])
    return joined_df.withColumn(
        flag_column, coalesce(flag_column, isnotnull("source_system_id"))
    )
