"""Suppression checks against do-not-call lists and privacy requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    trim,
    when,
)

from optledger.functions.text import digits
from optledger.functions.times import timestamp_literal, parse_timestamp
from optledger.model import MAIL_CHANNELS, OPT_IN, PHONE_CHANNELS
from optledger.normalize.privacy_requests import (
    DELETE,
    request_type,
    requested_phone,
    filter_withdrawals,
)
from optledger.operators.keyed import join_lookup
from optledger.sources.feeds import EXTERNAL_LEADS, PRIVACY_REQUESTS


def scrub_leads(leads_df: DataFrame, dnc_df: DataFrame, now: datetime) -> DataFrame:
    """Flag whether each lead phone number was ever on a do-not-call list, and count the lists it is currently on.

    An unparseable start or expiry date is treated as unbounded, which errs on the side of not calling.
    """
    has_started = coalesce(
        parse_timestamp("start_date") <= timestamp_literal(now), lit(True)
    )
    not_expired = coalesce(
        parse_timestamp("expired_date") > timestamp_literal(now), lit(True)
    )
    dnc_status_df = (
        dnc_df.select(
            digits("phone_number").alias("phone"),
            "dnc_list",
            (has_started & not_expired).alias("in_force"),
        )
        .groupBy("phone")
        .agg(
            lit(True).alias("ever_listed"),
            bool_or("in_force").alias("blocked"),
            count_distinct(when(col("in_force"), col("dnc_list"))).alias("list_count"),
        )
    )
    lead_phones_df = (
        EXTERNAL_LEADS.dialable_phones(leads_df)
        .select("external_lead_id", "phone")
        .dropna()
        .distinct()
    )
    return join_lookup(lead_phones_df, dnc_status_df, ["phone"]).fillna(
        {"ever_listed": False, "blocked": False, "list_count": 0}
    )


def get_privacy_request_footprints(
    requests_df: DataFrame, consents_df: DataFrame
) -> DataFrame:
    """Summarize the records that other sources still store for each contact with an opt-out or deletion request.

    Both sides are aggregated to one row per contact before the join.
    """
    contacts_by_type = create_map(
        lit("email"), "email_address", lit("phone"), requested_phone()
    )
    withdrawals_df = (
        filter_withdrawals(requests_df)
        .select(
            explode(contacts_by_type).alias("kind", "contact"),
            (request_type() == DELETE).alias("deletes"),
        )
        .filter(trim("contact") != "")
        .groupBy("kind", "contact")
        .agg(bool_or("deletes").alias("delete_requested"))
    )
    channel = col("channel")
    contact_type = when(channel.isin(*MAIL_CHANNELS), "email").when(
        channel.isin(*PHONE_CHANNELS), "phone"
    )
    footprints_df = (
        consents_df.filter(
            ~col("source_system_id").eqNullSafe(PRIVACY_REQUESTS.source_id)
        )
        .groupBy(contact_type.alias("kind"), col("object_key").alias("contact"))
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("source_system_id").alias("source_count"),
            count_if(col("active") & (col("decision") == OPT_IN)).alias(
                "active_opt_ins"
            ),
        )
    )
    return withdrawals_df.join(footprints_df, ["kind", "contact"], "left").fillna(0)
