import re

import pytest

from optledger.plans import build_jobs as jobs
from optledger.plans import build_jobs_sql as jobs_sql
from optledger.plans.warehouse import Warehouse
from optledger.quality.rules import unregistered
from tests.compare import assert_matches_sql, parametrize_jobs, get_physical_plan


@parametrize_jobs(
    {
        jobs.stage_all_sources: jobs_sql.ALL_STAGING_ROWS,
        jobs.incremental_staging: jobs_sql.INCREMENTAL_STAGING,
        jobs.incremental_build: jobs_sql.INCREMENTAL_TARGET,
        jobs.daily_heavy_build: jobs_sql.DAILY_BUILD_TARGET,
        jobs.hourly_light_build: jobs_sql.HOURLY_BUILD_HISTORY,
        jobs.reload_from_date: jobs_sql.RELOADED_STAGING,
        jobs.reload_per_source_dates: jobs_sql.RELOADED_TARGET,
        jobs.backfill_one_source: jobs_sql.BACKFILLED_HISTORY,
        jobs.full_refresh_build: jobs_sql.REFRESHED_TARGET,
        jobs.purge_and_rebuild_source: jobs_sql.HISTORY_AFTER_PURGE,
        jobs.onboard_new_source: jobs_sql.ONBOARDING_PROGRESS,
        jobs.add_column_build: jobs_sql.TARGET_WITH_ORIGIN,
        jobs.serving_view_changes: jobs_sql.CHANGES_WITHOUT_PROFILES,
        jobs.legacy_cutover: jobs_sql.HISTORY_AFTER_CUTOVER,
    }
)
def test_job_matches_sql(spark, job, statement, awkward):
    assert_matches_sql(job(spark, awkward), statement, awkward)


def test_initial_build_matches_sql_and_simulation_jobs_cannot_overwrite_it(
    spark, sample, tmp_path
):
    assert_matches_sql(
        jobs.full_build(spark, sample, str(tmp_path)), jobs_sql.FIRST_BUILD_VIEW, sample
    )
    with pytest.raises(ValueError, match="needs empty storage"):
        jobs.purge_and_rebuild_source(spark, sample, str(tmp_path))


def test_registry_joins_do_not_shuffle_by_source_id(
    spark, awkward, tmp_path, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    target_df = jobs.add_column_build(spark, awkward, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for df in (
        *written,
        warehouse.serving.read(),
        unregistered(target_df, warehouse.registry.read()),
    ):
        assert not re.search(
            r"hashpartitioning\((xxhash64\()?source_system_id#\d+L, \d+\)",
            get_physical_plan(df),
        )
    assert_matches_sql(target_df, jobs_sql.TARGET_WITH_ORIGIN, awkward)
