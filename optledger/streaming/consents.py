"""Streaming updates to the staging and history tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from optledger.model import BUSINESS_KEY, STAGING_SCHEMA, UPSERT_KEY, latest_load_first
from optledger.normalize.catalog import Source, conform_to_staging
from optledger.operators.frames import union_all
from optledger.operators.merge import keep_first
from optledger.plans.history import replay_snapshots
from optledger.sources.landing import Landing
from optledger.storage.table import Table
from optledger.streaming.sinks import merge_batches


def build_staging_stream(
    feeds: Mapping[Source, DataFrame], lookups: Landing
) -> DataFrame:
    """Normalize and union feed streams into staging rows. The batch rules are stateless, so they apply unchanged."""
    return union_all(
        conform_to_staging(source.apply(df, lookups)) for source, df in feeds.items()
    )


def upsert_latest_records(
    staged_df: DataFrame, staging_table: Table
) -> DataStreamWriter:
    """Keep the latest row per upsert key. A late-arriving older row never overwrites a newer stored one.

    Rows with a null in any key column never match, so they are not deduplicated.
    """
    merge_fn = partial(keep_first, key=UPSERT_KEY, order=latest_load_first())
    return merge_batches(
        staged_df.select(*STAGING_SCHEMA.names), staging_table, UPSERT_KEY, merge_fn
    )


def maintain_load_time_history(
    staged_df: DataFrame, state_table: Table
) -> DataStreamWriter:
    """Maintain a history whose versions are effective from their load time, recomputing it for late-arriving rows.

    The table stores the `replay_snapshots` output for each key and serves as both state and result.
    Use `extract_versions` to read the history from it.
    """

    def recompute_history(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return replay_snapshots(
            existing_df.select(*STAGING_SCHEMA.names).unionByName(batch_df),
            col("etl_timestamp"),
        )

    return merge_batches(
        staged_df.select(*STAGING_SCHEMA.names),
        state_table,
        BUSINESS_KEY,
        recompute_history,
    )
