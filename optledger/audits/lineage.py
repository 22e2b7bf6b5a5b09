"""Lineage from served consents back to the raw feed rows that support or oppose them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from optledger.functions.text import is_blank
from optledger.model import BUSINESS_KEY, EMAIL, PHONE, SMS
from optledger.normalize.catalog import LEADS, LOANS, PROFILES, SOURCES, TEXTING, Source
from optledger.normalize.fan_out import TRACE
from optledger.operators.frames import union_all
from optledger.operators.keyed import join_lookup
from optledger.sources.landing import Landing

# Flag column for each source and channel. A default decision is assumed when the flag is blank.
_FLAG_COLUMNS_BY_SOURCE = {
    LEADS.id: {EMAIL: "email_opt_in", SMS: "sms_opt_in", PHONE: "phone_opt_in"},
    TEXTING.id: {PHONE: "tm_opt_in_text_message__c"},
    PROFILES.id: {
        EMAIL: "email_opt_in",
        SMS: "marketing_opt_in",
        PHONE: "phone_opt_in",
    },
    LOANS.id: {SMS: "permission_to_text_ind", PHONE: "permission_to_call_ind"},
}


def trace_lineage(served_df: DataFrame, landing: Landing) -> DataFrame:
    """Return the supporting and opposing row counts, landing times and `assumed` flag for each served consent.

    A feed row supports a consent if it has the same decision and start date, and opposes it if it has the
    opposite decision. A consent is assumed if the flag is blank in every supporting row.
    """
    consents_df = served_df.selectExpr(
        *BUSINESS_KEY, "struct(decision, consent_start_date) AS served"
    )
    joined_df = join_lookup(
        union_all(_stage_with_row_ids(source, landing) for source in SOURCES),
        consents_df,
        BUSINESS_KEY,
    )
    same_decision = col("decision") == col("served.decision")
    relevant_df = joined_df.filter(
        ~same_decision
        | same_decision & F.expr("consent_start_date <=> served.consent_start_date")
    )
    # Deduplicate so that a feed row fanned out by a lookup join is counted once.
    deduped_df = relevant_df.select(
        *BUSINESS_KEY, "served", "row_id", "decision", "landed_at", "blank"
    ).distinct()
    agg_exprs = {
        "supporting_rows": count_if(same_decision),
        "opposing_rows": count_if(~same_decision),
        "first_supported_at": F.min(when(same_decision, col("landed_at"))),
        "last_opposed_at": F.max(when(~same_decision, col("landed_at"))),
        "assumed": bool_and(when(same_decision, col("blank"))),
    }
    summary_df = deduped_df.groupBy(*BUSINESS_KEY, "served").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return summary_df.select(*BUSINESS_KEY, "served.*", *agg_exprs)


def _stage_with_row_ids(source: Source, landing: Landing) -> DataFrame:
    """Return a source's staging rows with the feed row's `row_id` and whether the channel's flag is `blank`."""
    feed = source.feed
    row_id = monotonically_increasing_id().alias("row_id")
    consent_columns = [*BUSINESS_KEY, "decision", "consent_start_date", "landed_at"]
    if source.id not in _FLAG_COLUMNS_BY_SOURCE:
        return source.pull(landing).select(
            *consent_columns, row_id, lit(False).alias("blank")
        )
    blank_channels = (
        when(is_blank(feed.delivered(flag)), channel)
        for channel, flag in _FLAG_COLUMNS_BY_SOURCE[source.id].items()
    )
    traced_df = landing.read(feed).withColumn(
        TRACE, struct(row_id, array_compact(array(*blank_channels)).alias("blanks"))
    )
    is_flag_blank = array_contains(col(TRACE)["blanks"], col("channel"))
    return source.apply(traced_df, landing).select(
        *consent_columns, f"{TRACE}.row_id", is_flag_blank.alias("blank")
    )
