"""Profiling of raw flag values and timestamp strings, to guide changes to the parsing rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from optledger.functions.text import upper_trim, is_blank
from optledger.functions.times import parse_timestamp
from optledger.sources.feeds import Feed

ASSUMED = "assumed"
DROPPED = "dropped"
IGNORED = "ignored"


def profile_flag_values(df: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per permission flag and trimmed, uppercased value, and report how staging handles them.

    `outcome` is the explicit decision, `assumed` if a blank flag gets its channel's default,
    `dropped` if an invalid value discards that channel's consent, or `ignored` if the value comes
    from a delivery that doesn't provide that flag.
    """
    unpivoted_df = _unpivot_columns(
        df, feed, {name: feed.delivered(name) for name in feed.flag_columns}
    )
    is_ignored = ~is_blank("text") & isnull("as_read")
    outcome = when(is_ignored, IGNORED).otherwise(
        coalesce(feed.decision("as_read", if_blank=ASSUMED), lit(DROPPED))
    )
    value = coalesce(upper_trim("text"), lit(""))
    counts_df = unpivoted_df.groupBy(
        "table_name", "column_name", value.alias("value"), outcome.alias("outcome")
    ).count()
    return counts_df.selectExpr(
        "table_name", "column_name", "value", "count AS row_count", "outcome"
    )


def find_unparseable_timestamps(df: DataFrame, feed: Feed) -> DataFrame:
    """Count non-blank timestamps and load tags that parse to null, by `pattern`, with the minimum value as `example`.

    A pattern has `9` for each digit and `a` for each word, which helps distinguish new formats from typos.
    An unparseable load time is the most serious case, because the whole row is dropped.
    """
    parse_exprs = {name: parse_timestamp(name) for name in feed.time_text_columns} | {
        feed.load_column: feed.load_time()
    }
    pattern = regexp_replace(regexp_replace("text", "[0-9]", "9"), r"\p{L}+", "a")
    return (
        _unpivot_columns(df, feed, parse_exprs)
        .filter(~is_blank("text") & isnull("as_read"))
        .groupBy("table_name", "column_name", pattern.alias("pattern"))
        .agg(count("*").alias("row_count"), F.min("text").alias("example"))
    )


def _unpivot_columns(
    df: DataFrame, feed: Feed, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the given columns to one row per cell, with the raw `text` and the value staging reads (`as_read`)."""
    column_structs = (
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("text"),
            expr.alias("as_read"),
        )
        for name, expr in parse_exprs.items()
    )
    return df.select(lit(feed.name).alias("table_name"), inline(array(*column_structs)))
