"""Registry of build sources. To add one, define its `Feed`, write its normalization rules and register it here."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from optledger.functions.times import timestamp_literal
from optledger.model import STAGING_SCHEMA
from optledger.normalize import (
    brand_profiles,
    dnc_phones,
    external_leads,
    loan_contacts,
    privacy_requests,
    sms_stops,
    texting_permissions,
)
from optledger.operators.contract import enforce_contract
from optledger.operators.frames import create_empty_df, union_all
from optledger.session import run_concurrently
from optledger.sources import feeds
from optledger.sources.landing import Landing
from optledger.sources.tables import OFFER_DATES, PROFILE_SEGMENTS, InputTable


@dataclass(frozen=True)
class Source:
    """A feed whose rows can be normalized independently of each other.

    `normalize` takes the feed's rows followed by each of the `lookups`. A missing lookup is treated as empty.
    """

    feed: feeds.Feed
    normalize: Callable[..., DataFrame]
    lookups: tuple[InputTable, ...] = ()

    @property
    def id(self) -> int:
        return self.feed.source_id

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Source":
        """Return a copy of this source that applies `transform` after normalization, e.g. to add a column."""
        return replace(
            self, normalize=lambda *inputs: transform(self.normalize(*inputs))
        )

    def absent_inputs(self, landing: Landing) -> list[str]:
        """Return the names of missing tables and deliveries. Raise `ContractError` if an input lacks a column."""
        return [
            name
            for table in (self.feed, *self.lookups)
            for name in landing.inspect(table)
        ]

    def apply(self, raw_df: DataFrame, landing: Landing) -> DataFrame:
        """Normalize a batch or a stream of the feed's rows."""
        return self.normalize(raw_df, *map(landing.read_or_empty, self.lookups))

    def pull(self, landing: Landing, watermark: datetime | None = None) -> DataFrame:
        """Return the normalized rows loaded strictly after `watermark`, or all rows if it is None."""
        raw_df = landing.read(self.feed)
        if watermark is None:
            return self.apply(raw_df, landing)
        recent_df = self.apply(
            raw_df.filter(self.feed.may_be_loaded_after(watermark)), landing
        )
        return recent_df.filter(col("etl_timestamp") > timestamp_literal(watermark))


class FullHistorySource(Source):
    """A feed in which a new row can cause older rows to be emitted, so `normalize` applies the watermark itself."""

    def pull(self, landing: Landing, watermark: datetime | None = None) -> DataFrame:
        return self.normalize(landing.read(self.feed), watermark)


PRIVACY = Source(feeds.PRIVACY_REQUESTS, privacy_requests.normalize)
DO_NOT_CALL = Source(feeds.DNC_PHONES, dnc_phones.normalize)
LEADS = Source(feeds.EXTERNAL_LEADS, external_leads.normalize)
TEXTING = Source(
    feeds.TEXTING_PERMISSIONS, texting_permissions.normalize, (OFFER_DATES,)
)
PROFILES = Source(feeds.BRAND_PROFILES, brand_profiles.normalize, (PROFILE_SEGMENTS,))
LOANS = Source(feeds.LOAN_CONTACTS, loan_contacts.normalize)
STOPS = FullHistorySource(feeds.SMS_MESSAGES, sms_stops.normalize)

ROW_BY_ROW_SOURCES = (PRIVACY, DO_NOT_CALL, LEADS, TEXTING, PROFILES, LOANS)
SOURCES = (*ROW_BY_ROW_SOURCES, STOPS)


def conform_to_staging(
    normalized_df: DataFrame, contract: StructType = STAGING_SCHEMA
) -> DataFrame:
    """Enforce the staging schema on a source's rows.

    This runs per source because a union would silently widen an incorrect type.
    """
    return enforce_contract(normalized_df.drop("landed_at"), contract)


def build_staging_rows(
    landing: Landing,
    sources: Iterable[Source] = SOURCES,
    watermarks: Mapping[int, datetime | None] | None = None,
    contract: StructType = STAGING_SCHEMA,
) -> DataFrame:
    """Union the staging rows of the given sources, applying each source's watermark if it has one."""

    def stage_source(source: Source) -> DataFrame:
        return conform_to_staging(
            source.pull(landing, (watermarks or {}).get(source.id)), contract
        )

    staging_dfs = run_concurrently(landing.spark, stage_source, sources)
    return (
        union_all(staging_dfs)
        if staging_dfs
        else create_empty_df(landing.spark, contract)
    )
