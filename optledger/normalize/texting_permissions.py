"""Source 4: standing and offer-bound texting permissions recorded by customer service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnull, lit, when

from optledger.functions.text import digits, upper_trim
from optledger.functions.times import parse_timestamp
from optledger.model import ALL, MARKETING, OPT_IN, OPT_OUT, PHONE, SMS, TRANSACTIONAL
from optledger.normalize import groups
from optledger.normalize.fan_out import ChannelConsent, explode_consents
from optledger.operators.frames import repeat_rows, with_computed_once
from optledger.operators.keyed import join_lookup
from optledger.sources.feeds import TEXTING_PERMISSIONS
from optledger.sources.tables import QUOTE, TOUR

# Permission purposes and origins that need special handling.
OFFER_PURPOSE = "OFFER TRANSACTION"
FULL_PURPOSE = "FULL TCPA"
PROMOTIONAL_ORIGIN = "JOURNEY OFFERS"
WITHDRAWAL_ORIGIN_PATTERN = "%OPT%OUT%"


def normalize(permissions: DataFrame, offer_dates: DataFrame) -> DataFrame:
    """Return the union of normalized standing and offer-bound permissions."""
    return normalize_standing(permissions).unionByName(
        normalize_offer_bound(permissions, offer_dates)
    )


def is_offer_bound() -> Column:
    """Return whether a permission applies to a single offer.

    The result is null when the purpose is null, so such rows are neither standing nor offer-bound.
    """
    return upper_trim("tmopt_in_for__c") == OFFER_PURPOSE


def normalize_standing(permissions: DataFrame) -> DataFrame:
    """Return an SMS consent for each opt-in or withdrawal, and a phone consent for each promotional row.

    A withdrawal takes effect on its opt-out date and is dropped if that date cannot be parsed.
    """
    origin = upper_trim("tmsource__c")
    is_opt_out = origin.like(WITHDRAWAL_ORIGIN_PATTERN)
    is_full_tcpa = upper_trim("tmopt_in_for__c") == FULL_PURPOSE
    is_promotional = is_full_tcpa & (origin == PROMOTIONAL_ORIGIN)

    status = when(is_opt_out, OPT_OUT).when(_is_opted_in(), OPT_IN)
    scope = (
        when(is_promotional, MARKETING).when(is_full_tcpa, ALL).otherwise(TRANSACTIONAL)
    )
    event_time = parse_timestamp(
        when(is_opt_out, col("tmopt_out_date__c")).otherwise(col("tmreceived_date__c"))
    )
    start = coalesce(
        event_time, when(is_opt_out, None).otherwise(TEXTING_PERMISSIONS.load_time())
    )
    phone = digits("tmphone_number__c")
    return explode_consents(
        with_computed_once(
            permissions.filter(~is_offer_bound()), "start", start
        ).filter("start IS NOT NULL"),
        TEXTING_PERMISSIONS,
        ChannelConsent(SMS, phone, status, scope),
        ChannelConsent(PHONE, when(is_promotional, phone), status.otherwise(OPT_OUT)),
        identifier="id",
        group=_consumer_group(),
        start=col("start"),
    )


def normalize_offer_bound(permissions: DataFrame, offer_dates: DataFrame) -> DataFrame:
    """Return an SMS opt-in for each offer expiry, using the expiry as both its start and end time."""
    opt_ins = permissions.filter(is_offer_bound() & _is_opted_in())
    with_expiry = opt_ins.join(
        get_offer_expiries(offer_dates), col("tmsource_id__c") == col("offer_number")
    )
    return explode_consents(
        repeat_rows(with_expiry, "copies"),
        TEXTING_PERMISSIONS,
        ChannelConsent(SMS, digits("tmphone_number__c"), OPT_IN),
        identifier="id",
        group=_consumer_group(),
        start=col("expiry"),
        end=col("expiry"),
    )


def get_offer_expiries(offer_dates: DataFrame) -> DataFrame:
    """Return each parseable `expiry` of an offer, with the number of rows it represents in `copies`.

    An offer has one expiry per quote-tour pair: the tour's end time if present, otherwise the
    quote's. Pairs are counted without building the cross product: a tour's end time counts once
    per quote, and a quote's counts once per tour with no end time.
    """
    is_quote = col("feed") == QUOTE
    is_tour = col("feed") == TOUR
    dates = offer_dates.filter(is_quote | is_tour)
    counts = dates.groupBy("offer_number").agg(
        count_if(is_quote).alias("quotes"),
        count_if(is_tour).alias("tours"),
        count_if(is_tour & isnull("end_time")).alias("endless_tours"),
    )
    tour_copies = greatest("quotes", lit(1))
    quote_copies = when(col("tours") == 0, 1).otherwise(col("endless_tours"))
    valid_expiries = with_computed_once(
        dates, "expiry", parse_timestamp("end_time")
    ).filter("expiry IS NOT NULL")
    return join_lookup(valid_expiries, counts, ["offer_number"]).select(
        "offer_number",
        "expiry",
        when(is_tour, tour_copies).otherwise(quote_copies).alias("copies"),
    )


def _is_opted_in() -> Column:
    return upper_trim("tm_opt_in_text_message__c") == "TRUE"


def _consumer_group() -> Column:
    return coalesce("tmsource__c", lit(groups.TEXTING_DEFAULT))
