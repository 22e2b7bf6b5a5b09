"""The normalization step shared by all feeds: explode each raw row into one staging row per channel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from optledger.model import MARKETING
from optledger.operators.frames import with_computed_once
from optledger.sources.feeds import Feed

# Optional column passed through from a raw row to its staging rows. It is not part of any feed's schema.
TRACE = "trace"


@dataclass(frozen=True)
class ChannelConsent:
    """A raw row's consent for one channel. A blank contact or a null decision produces no staging row."""

    channel: str
    contact: Column
    decision: Column | str
    communication_type: Column | str = MARKETING

    def as_struct(self) -> Column:
        return struct(
            self.contact.alias("object_key"),
            lit(self.channel).alias("channel"),
            lit(self.communication_type).alias("communication_type"),
            lit(self.decision).alias("decision"),
        )


def explode_consents(
    raw_df: DataFrame,
    feed: Feed,
    *consents: ChannelConsent,
    identifier: str,
    group: Column,
    start: Column,
    end: Column | None = None,
) -> DataFrame:
    """Explode the raw rows of `feed` into staging rows, dropping those without a parseable load time.

    All channels come from a single scan. `start` and `end` may reference the load time as
    `etl_timestamp`. The raw row's `landed_at` is appended to the ten staging columns for auditing.
    """
    shared_cols = {
        "consent_start_date": start,
        "consent_end_date": lit(None).cast("timestamp_ntz") if end is None else end,
        "consumer_group": group,
        "source_identifier": col(identifier),
        "source_system_id": lit(feed.source_id).cast("bigint"),
    }
    # Project the array as its own column so that a phone expression shared by two channels is evaluated once.
    channels = array(*(consent.as_struct() for consent in consents))
    return (
        with_computed_once(raw_df, "etl_timestamp", feed.load_time())
        .filter("etl_timestamp IS NOT NULL")
        .withColumns({**shared_cols, "_channels": channels})
        .selectExpr(
            "inline_outer(_channels)",
            *shared_cols,
            "etl_timestamp",
            "landed_at",
            *({TRACE} & set(raw_df.columns)),
        )
        .filter("decision IS NOT NULL AND trim(object_key) <> ''")
    )
