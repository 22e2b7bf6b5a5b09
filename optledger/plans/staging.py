"""The staging layer: load each source incrementally and merge on the upsert key."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from optledger.functions.times import timestamp_literal
from optledger.model import BUSINESS_KEY, UPSERT_KEY, latest_load_first
from optledger.normalize.catalog import SOURCES, Source, build_staging_rows
from optledger.operators.contract import ContractError
from optledger.operators.keyed import KeyFilter, hash_keys
from optledger.operators.merge import MergeFn, upsert
from optledger.plans.settings import BuildSettings, Reload
from optledger.session import run_concurrently
from optledger.sources.landing import Landing
from optledger.storage.changes import merge_rows
from optledger.storage.scratch import keep, scratch_scope
from optledger.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """The number of `rows` a staging run upserted and the business keys it `touched` (omitted if too many)."""

    rows: int
    touched: KeyFilter | None = None
    warnings: Sequence[str] = ()


def get_watermarks(staging_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each source's `watermark`: its maximum load time, shared by all of its deliveries."""
    return staging_df.groupBy("source_system_id").agg(
        F.max("etl_timestamp").alias("watermark"), *extra_aggs
    )


def update_staging(
    landing: Landing,
    staging: Table,
    settings: BuildSettings,
    sources: Sequence[Source] = SOURCES,
) -> StagingResult:
    """Load the selected sources into staging. Missing inputs are skipped with a warning."""
    selected_ids = settings.selected([source.id for source in sources])
    selected_sources = [source for source in sources if source.id in selected_ids]
    input_checks = run_concurrently(
        landing.spark,
        lambda source: _check_source_inputs(landing, source, settings),
        selected_sources,
    )
    available_sources = [
        source
        for source, (is_available, _) in zip(selected_sources, input_checks)
        if is_available
    ]
    source_ids = [source.id for source in available_sources]
    warnings = [
        warning for _, source_warnings in input_checks for warning in source_warnings
    ]

    if settings.full_refresh or not staging.exists():
        result = StagingResult(
            staging.overwrite(
                build_staging_rows(
                    landing, available_sources, contract=staging.contract
                ),
                source_ids,
            )
        )
    else:
        bounds = _get_lower_bounds(staging, settings, source_ids)
        warnings += [
            f"source {source_id} has no watermark; reload it"
            for source_id in source_ids
            if source_id not in bounds
        ]
        sources_to_load = [
            source for source in available_sources if source.id in bounds
        ]
        result = merge_into(
            staging,
            build_staging_rows(landing, sources_to_load, bounds, staging.contract),
        )

    for warning in warnings:
        log.warning(warning)
    return replace(result, warnings=warnings)


def validate_sources(
    landing: Landing, sources: Sequence[Source] = SOURCES
) -> list[str]:
    """Dry-run each source's transformations on empty input and return the names of missing inputs.

    Raises `ContractError` if an input is missing a column or a transformation violates the staging contract.
    """
    missing_inputs = [
        name for source in sources for name in source.absent_inputs(landing)
    ]
    with scratch_scope():
        build_staging_rows(
            landing.as_of(datetime.min),
            [source for source in sources if source.feed.name not in missing_inputs],
        )
    return missing_inputs


def overwrite_records(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert an incremental batch: incoming records replace stored records with the same upsert key."""
    return upsert(stored, batch, UPSERT_KEY, latest_load_first())


def merge_into(
    staging: Table,
    batch: DataFrame,
    merge_fn: MergeFn = overwrite_records,
    key: Sequence[str] = UPSERT_KEY,
    **metadata: Any,
) -> StagingResult:
    """Merge a batch into staging on `key`, reading only the sources present in the batch."""
    materialized = keep(batch, sources=collect_set(struct("source_system_id")))
    if materialized.size == 0:
        return StagingResult(0)
    row_count, replaced = merge_rows(
        staging,
        materialized,
        key,
        merge_fn,
        [source_id for (source_id,) in materialized.measures["sources"]],
        **metadata,
    )
    # A replaced row may have been the current row of a different business key than its replacement.
    key_hashes = hash_keys(materialized.rows, BUSINESS_KEY).union(
        hash_keys(replaced.rows, BUSINESS_KEY)
    )
    return StagingResult(
        row_count,
        KeyFilter.of(BUSINESS_KEY, key_hashes, materialized.size + replaced.size),
    )


def preview_reloads(
    staging_df: DataFrame, registry_df: DataFrame, reloads: Mapping[str, Reload]
) -> DataFrame:
    """Return the lower bound and the count of staged rows above it for each registered source and named reload."""
    start_columns = {
        name: _reload_start_column(reload) for name, reload in reloads.items()
    }
    counts_above = array(
        *(count_if(col("etl_timestamp") > start) for start in start_columns.values())
    )
    reload_structs = (
        struct(
            lit(name).alias("setting"),
            start.alias("start"),
            get("above", index).alias("rows_above"),
        )
        for index, (name, start) in enumerate(start_columns.items())
    )
    return (
        registry_df.select("source_system_id")
        .join(
            get_watermarks(staging_df, counts_above.alias("above")),
            "source_system_id",
            "left",
        )
        .select("source_system_id", "watermark", inline(array(*reload_structs)))
        .select(
            "setting",
            "source_system_id",
            "watermark",
            isnotnull("start").alias("reloaded"),
            coalesce("start", "watermark").alias("lower_bound"),
            coalesce("rows_above", lit(0)).alias("rows_above"),
        )
    )


def _reload_start_column(reload: Reload) -> Column:
    start = (
        lit(None).cast("timestamp_ntz")
        if reload.for_all is None
        else timestamp_literal(reload.for_all)
    )
    for source_id, start_time in reload.per_source.items():
        start = when(
            col("source_system_id") == source_id, timestamp_literal(start_time)
        ).otherwise(start)
    return start


def _get_lower_bounds(
    staging: Table, settings: BuildSettings, source_ids: Sequence[int]
) -> dict[int, datetime | None]:
    """Return the lower bound for each source to load. A bound of None means a full load."""
    watermarks = dict(
        get_watermarks(
            staging.read(source_ids).filter(col("source_system_id").isin(source_ids))
        ).collect()
    )
    bounds = {
        source_id: settings.reload.start_of(source_id) or watermarks.get(source_id)
        for source_id in source_ids
    }
    return {
        source_id: bound
        for source_id, bound in bounds.items()
        if bound is not None or settings.load_new_sources
    }


def _check_source_inputs(
    landing: Landing, source: Source, settings: BuildSettings
) -> tuple[bool, list[str]]:
    """Return whether a source can be loaded, plus any input warnings. A missing lookup or delivery is tolerated."""
    try:
        missing_inputs = source.absent_inputs(landing)
    except ContractError as error:
        if not settings.skip_broken_sources:
            raise
        return False, [f"source {source.id} was skipped for {error}"]
    return source.feed.name not in missing_inputs, [
        f"{name} is absent and was skipped" for name in missing_inputs
    ]
