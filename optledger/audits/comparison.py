"""Reconciliation checks to run before migrating consumers to the new tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from optledger.model import (
    BUSINESS_KEY,
    CHECKED_COLUMNS,
    OPT_IN,
    OPT_OUT,
    STAGING_SCHEMA,
    latest_consent_first,
)
from optledger.operators.keyed import first_per_key
from optledger.plans.serving import is_served

# Use the same key type on both sides; otherwise the join would cast one side and shuffle it again.
_PACKED_KEY = StructType([STAGING_SCHEMA[name] for name in BUSINESS_KEY])


def reconcile(staging_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Compare staging rows with active legacy rows, returning a status and the differing columns per business key.

    The join key is a struct, for null-safe equality, preceded by a hash that is fast to sort.
    Each side is deduplicated on that same pair of columns, so the joins need no extra shuffle.
    """
    key_exprs = {
        "key_hash": F.hash(*BUSINESS_KEY),
        "key": struct(*BUSINESS_KEY).cast(_PACKED_KEY),
    }
    join_keys = list(key_exprs)
    checked_values = struct(*CHECKED_COLUMNS)
    keyed_df = staging_df.withColumns(key_exprs)
    active_df = legacy_df.filter("active").withColumns(key_exprs)
    new_df = first_per_key(keyed_df, join_keys, latest_consent_first()).select(
        *join_keys, checked_values.alias("new")
    )
    old_df = first_per_key(active_df, join_keys, latest_consent_first()).select(
        *join_keys, checked_values.alias("old")
    )
    joined_df = new_df.join(
        old_df.join(active_df.groupBy(join_keys).count(), join_keys), join_keys, "full"
    )

    diff_columns = concat_ws(
        ",",
        *(
            when(expr(f"NOT new.{name} <=> old.{name}"), name)
            for name in CHECKED_COLUMNS
        ),
    )
    status = (
        when(isnull("old"), "only_new")
        .when(isnull("new"), "only_legacy")
        .when(diff_columns == "", "same")
        .otherwise("differs")
    )
    return joined_df.select(
        "key.*",
        status.alias("status"),
        when(status == "differs", diff_columns).alias("differing_columns"),
        col("new.decision").alias("new_decision"),
        col("old.decision").alias("legacy_decision"),
        coalesce("count", lit(0)).alias("legacy_active_rows"),
    )


def find_active_flag_errors(target_df: DataFrame) -> DataFrame:
    """Return business keys whose `active` flag is not set on exactly the row that a build would select.

    `problem` is `none`, `several`, or `outdated` if the only active row is the wrong one. The decision for
    these keys can change at cutover; `overrides_opt_out` flags the most serious cases.
    """
    valid_df = target_df.dropna(subset=BUSINESS_KEY).fillna({"active": False})
    latest_df = first_per_key(
        valid_df, BUSINESS_KEY, [*latest_consent_first(), desc("active")]
    )
    active_by_key = valid_df.filter("active").groupBy(*BUSINESS_KEY)
    active_by_key = active_by_key.agg(
        count("*").alias("marks"), bool_or(col("decision") == OPT_IN).alias("allows")
    )
    problem = (
        when(isnull("marks"), "none")
        .when(col("marks") > 1, "several")
        .when(~col("active"), "outdated")
    )
    overrides_opt_out = col("allows") & (col("decision") == OPT_OUT)
    classified_df = latest_df.join(active_by_key, list(BUSINESS_KEY), "left").select(
        *BUSINESS_KEY,
        problem.alias("problem"),
        coalesce("marks", lit(0)).alias("active_rows"),
        col("decision").alias("current_decision"),
        coalesce(overrides_opt_out, lit(False)).alias("overrides_opt_out"),
    )
    return classified_df.filter("problem IS NOT NULL")


def count_rows_by_tier(target_df: DataFrame) -> DataFrame:
    """Count the total, active and served target rows per source."""
    return target_df.groupBy("source_system_id").agg(
        count("*").alias("total_rows"),
        count_if("active").alias("active_rows"),
        count_if(is_served()).alias("clean_rows"),
    )
