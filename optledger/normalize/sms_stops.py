"""Source 7: phone numbers that sent STOP."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from optledger.functions.text import digits
from optledger.functions.times import timestamp_literal
from optledger.model import OPT_OUT, PHONE
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.operators.frames import with_computed_once
from optledger.operators.keyed import having_keys, narrowed_to
from optledger.operators.sliced_window import SlicedWindow
from optledger.sources.feeds import SMS_MESSAGES
from optledger.sources.messages import (
    LOAN_SHORTCODE,
    MARKETING_SHORTCODE,
    MESSAGE_ORDER,
    communication_type,
    is_stop,
    phone_messages,
)
from optledger.storage.scratch import keep


def normalize(messages: DataFrame, stopped_after: datetime | None = None) -> DataFrame:
    """Return an opt-out for every message in the full history of each phone number that sent STOP.

    If `stopped_after` is given, only numbers with a STOP modified after that time are included.
    """
    stop_messages = phone_messages(messages.filter(is_stop()))
    if stopped_after is not None:
        stop_messages = stop_messages.filter(
            col("modifieddatetime") > timestamp_literal(stopped_after)
        )
    return build_opt_outs(messages, stop_messages)


def build_opt_outs(messages: DataFrame, phones: DataFrame) -> DataFrame:
    """Build an opt-out for every message whose phone number appears in `phones`.

    A marketing message is grouped under the previous message's keyword, which for a STOP
    identifies the campaign that prompted it.

    The phone numbers are materialized first to avoid shuffling unrelated messages. The matching
    messages are then materialized so that the large message table is scanned only once.
    """
    stopped = keep(phones.select("phone").distinct())
    timestamped = with_computed_once(
        messages.filter("modifieddatetime IS NOT NULL"), "phone", digits("mobile")
    )
    valid_df = timestamped.filter("phone <> ''").select(
        "phone", *MESSAGE_ORDER, "landed_at"
    )
    valid_df = narrowed_to(valid_df, stopped.rows, ["phone"], stopped.size)
    histories = keep(
        having_keys(valid_df, stopped.rows, ["phone"])
        if stopped.size
        else valid_df.filter("false")
    )
    phone_window = SlicedWindow.fit(
        histories.rows, ["phone"], MESSAGE_ORDER, size=histories.size
    )
    shortcode = col("shortcode")
    group = (
        when(shortcode == MARKETING_SHORTCODE, col("campaign"))
        .when(shortcode == LOAN_SHORTCODE, groups.LOAN_SERVICE)
        .otherwise(groups.UNKNOWN_SHORTCODE)
    )
    return explode_consents(
        phone_window.previous(histories.rows, "campaign", col("sharedkeyword")),
        SMS_MESSAGES,
        ChannelConsent(PHONE, col("phone"), OPT_OUT, communication_type()),
        identifier="subscriberid",
        group=group,
        start=col("actiondatetime"),
    )
