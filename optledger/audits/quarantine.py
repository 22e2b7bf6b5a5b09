"""Quarantine for raw rows that staging would silently drop, either entirely or for one channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from optledger.functions.text import has_digit, is_blank
from optledger.model import OPT_OUT
from optledger.operators.frames import union_all
from optledger.sources.feeds import FEEDS, Feed
from optledger.sources.landing import Landing
from optledger.storage.table import Table

OK = "ok"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def validation_status(feed: Feed) -> Column:
    """Return the first matching status: `bad_load_time`, `no_contact`, `unknown_flag` or `ok`."""
    has_contact = has_digit(concat_ws("", *feed.phone_texts()))
    if feed.email_column:
        has_contact |= ~is_blank(feed.email_column)
    status = when(feed.load_time().isNull(), "bad_load_time").when(
        ~has_contact, "no_contact"
    )
    for flag in feed.flag_columns:
        status = status.when(
            feed.decision(flag, if_blank=OPT_OUT).isNull(), "unknown_flag"
        )
    return status.otherwise(OK)


def get_rejected_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed rows that fail validation. Feed schemas differ, so raw values are serialized as JSON."""
    raw_row = to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("raw_row")
    classified_df = df.select(
        lit(feed.name).alias("table_name"),
        validation_status(feed).alias("verdict"),
        raw_row,
    )
    return classified_df.filter(col("verdict") != OK)


def quarantine_invalid_rows(
    landing: Landing, table: Table, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Overwrite the quarantine table and return the `row_count` per feed and validation status.

    Validation runs only once: the valid count is the total minus the quarantined count, and
    Parquet metadata provides the total without reading any columns.
    """
    feed_dfs = {feed: landing.read(feed) for feed in feeds}
    table.overwrite(
        union_all(get_rejected_rows(df, feed) for feed, df in feed_dfs.items())
    )

    all_rows_df = union_all(
        df.select(lit(feed.name).alias("table_name")) for feed, df in feed_dfs.items()
    )
    rejected_counts_df = table.read().groupBy("table_name", "verdict").count()
    return (
        union_all(
            [
                rejected_counts_df,
                all_rows_df.groupBy("table_name", lit(OK).alias("verdict")).count(),
                rejected_counts_df.withColumns(
                    {"verdict": lit(OK), "count": -col("count")}
                ),
            ]
        )
        .groupBy("table_name", "verdict")
        .agg(F.sum("count").alias("row_count"))
        .filter("row_count > 0")
    )
