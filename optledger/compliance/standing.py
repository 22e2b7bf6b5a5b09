"""Reports on current consent status across all sources. Each uses partial aggregation before the shuffle."""

import string
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    translate,
    trim,
    trunc,
    when,
)

from optledger.functions.text import digits
from optledger.functions.times import timestamp_literal
from optledger.model import (
    ALL,
    BUSINESS_KEY,
    MAIL_CHANNELS,
    MARKETING,
    OPT_IN,
    OPT_OUT,
    PHONE_CHANNELS,
)
from optledger.operators.sliced_window import SlicedWindow

RENEWAL_NOTICE = timedelta(days=90)

# Identifies a consent independently of its source system.
_CONSENT_KEY = ("object_key", "channel", "communication_type")


def build_audience(serving_df: DataFrame, now: datetime) -> DataFrame:
    """Build the send list: contacts with a marketing opt-in in effect and no opt-out in effect from any source."""
    is_effective = _has_started(now) & (
        col("consent_end_date") > timestamp_literal(now)
    )
    is_marketing = col("communication_type").isin(MARKETING, ALL)
    return (
        serving_df.filter(
            isnotnull("object_key") & is_marketing & _has_decision() & is_effective
        )
        .groupBy("object_key", "channel")
        .agg(
            bool_or(col("decision") == OPT_OUT).alias("refused"),
            count_distinct("source_system_id").alias("source_count"),
            F.max("consent_start_date").alias("latest_opt_in"),
            F.max("consent_end_date").alias("valid_until"),
        )
        .filter("NOT refused")
        .drop("refused")
    )


def find_consent_conflicts(consents_df: DataFrame) -> DataFrame:
    """Find consents whose sources disagree. The opt-out counts as newer if start dates are tied or missing.

    The arrays collected per consent contain only distinct source IDs.
    """

    def source_ids(decision: str) -> Column:
        return sort_array(
            collect_set(when(col("decision") == decision, col("source_system_id")))
        )

    def latest_start(decision: str) -> Column:
        return F.max(when(col("decision") == decision, col("consent_start_date")))

    has_conflict = (F.min("decision") != F.max("decision")) & (
        F.min("source_system_id") != F.max("source_system_id")
    )
    return (
        consents_df.filter(col("active") & _has_decision())
        .dropna(subset=BUSINESS_KEY)
        .groupBy(*_CONSENT_KEY)
        .agg(
            has_conflict.alias("disagree"),
            array_join(source_ids(OPT_IN).cast("array<string>"), ",").alias(
                "opt_in_sources"
            ),
            array_join(source_ids(OPT_OUT).cast("array<string>"), ",").alias(
                "opt_out_sources"
            ),
            latest_start(OPT_IN).alias("latest_opt_in"),
            latest_start(OPT_OUT).alias("latest_opt_out"),
            when(latest_start(OPT_IN) > latest_start(OPT_OUT), OPT_IN)
            .otherwise(OPT_OUT)
            .alias("newer_decision"),
        )
        .filter("disagree")
        .drop("disagree")
    )


def find_expiring_consents(
    consents_df: DataFrame, now: datetime, notice: timedelta = RENEWAL_NOTICE
) -> DataFrame:
    """Find consents whose currently valid opt-ins all expire within the notice period."""
    end = col("consent_end_date")
    is_valid_opt_in = (
        col("active")
        & (col("decision") == OPT_IN)
        & _has_started(now)
        & (end.isNull() | (end > timestamp_literal(now)))
    )
    return (
        consents_df.filter(is_valid_opt_in)
        .dropna(subset=_CONSENT_KEY)
        .groupBy(*_CONSENT_KEY)
        .agg(when(bool_and(end.isNotNull()), F.max(end)).alias("expires_at"))
        .filter(col("expires_at") <= timestamp_literal(now + notice))
        .withColumn(
            "days_left", datediff(col("expires_at").cast("date"), lit(now.date()))
        )
    )


def find_spelling_variants(consents_df: DataFrame) -> DataFrame:
    """Find contacts stored under multiple spellings and count the variants missing an opt-out that another has.

    Phone variants differ by punctuation or a leading 1; email variants by surrounding spaces or ASCII case.
    """
    channel = col("channel")
    phone = regexp_replace(digits("object_key"), r"\A1(?=\d{10}\z)", "")
    email = translate(
        trim("object_key"), string.ascii_uppercase, string.ascii_lowercase
    )
    normalized_contact = when(channel.isin(*PHONE_CHANNELS), phone).when(
        channel.isin(*MAIL_CHANNELS), email
    )
    return (
        consents_df.filter("active")
        .groupBy("channel", "object_key")
        .agg(
            count("*").alias("rows"),
            bool_or(col("decision").eqNullSafe(OPT_OUT)).alias("refused"),
        )
        .groupBy("channel", normalized_contact.alias("contact"))
        .agg(
            count("*").alias("spellings"),
            F.sum("rows").alias("row_count"),
            when(bool_or("refused"), count_if(~col("refused")))
            .otherwise(0)
            .alias("unprotected_spellings"),
        )
        .filter("contact <> '' AND spellings > 1")
    )


def count_monthly_changes(consents_df: DataFrame) -> DataFrame:
    """Count first decisions, withdrawals, re-opt-ins and unchanged decisions per month, source and channel.

    Rows with the same business key and load time form one event, which is an opt-out if any of them is.
    """
    valid_df = consents_df.filter(_has_decision()).dropna(
        subset=[*BUSINESS_KEY, "etl_timestamp"]
    )
    window = SlicedWindow.fit(
        valid_df, BUSINESS_KEY, ["etl_timestamp"], consents_df.count()
    )
    events_df = valid_df.groupBy(*BUSINESS_KEY, "etl_timestamp").agg(
        bool_or(col("decision") == OPT_OUT).alias("is_out")
    )
    is_opted_out = col("is_out")
    was_opted_out = col("was_out")
    month = trunc(col("etl_timestamp").cast("date"), "month")
    return (
        window.previous(events_df, "was_out", is_opted_out)
        .groupBy(month.alias("month_start"), "source_system_id", "channel")
        .agg(
            count_if(was_opted_out.isNull() & ~is_opted_out).alias("first_opt_ins"),
            count_if(was_opted_out.isNull() & is_opted_out).alias("first_opt_outs"),
            count_if(~was_opted_out & is_opted_out).alias("withdrawals"),
            count_if(was_opted_out & ~is_opted_out).alias("comebacks"),
            count_if(was_opted_out == is_opted_out).alias("unchanged"),
        )
    )


def _has_decision() -> Column:
    return col("decision").isin(OPT_IN, OPT_OUT)


def _has_started(now: datetime) -> Column:
    return isnull("consent_start_date") | (
        col("consent_start_date") <= timestamp_literal(now)
    )
