"""Definitions of the non-feed inputs: lookup tables and externally maintained tables."""

from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from optledger.model import (
    LOG_ENTRY_SCHEMA,
    REGISTRY_SCHEMA,
    TARGET_SCHEMA,
    TEXT,
    shape,
)

# The two deliveries that make up `offer_dates`.
QUOTE, TOUR = "QUOTE", "TOUR"


@dataclass(frozen=True)
class InputTable:
    """The name and read schema of a table in the landing area.

    `deliveries` lists the values of the `feed` column when several deliveries share the table.
    `lacking` maps a delivery to the columns it doesn't provide. `main_delivery`, if set, is
    required for the other deliveries to be usable.
    """

    name: str
    schema: StructType
    _: KW_ONLY
    deliveries: tuple[str, ...] = ()
    lacking: Mapping[str, tuple[str, ...]] = field(default_factory=dict, compare=False)
    main_delivery: str | None = None

    def delivery(self, name: str) -> "InputTable":
        """Return a standalone table definition for one delivery, such as `brand_profiles_tap`."""
        excluded_columns = ("feed", *self.lacking.get(name, ()))
        delivery_schema = StructType(
            [column for column in self.schema if column.name not in excluded_columns]
        )
        return InputTable(f"{self.name}_{name.lower()}", delivery_schema)

    def delivered(self, column: str) -> Column:
        """Return the column, set to null for deliveries that don't provide it."""
        excluded_feeds = [
            name
            for name, missing_columns in self.lacking.items()
            if column in missing_columns
        ]
        return (
            when(~col("feed").isin(excluded_feeds), col(column))
            if excluded_feeds
            else col(column)
        )


OFFER_DATES = InputTable(
    "offer_dates",
    shape(offer_number=TEXT, feed=TEXT, end_time=TEXT),
    deliveries=(QUOTE, TOUR),
)
PROFILE_SEGMENTS = InputTable(
    "profile_segments", shape(source_id=TEXT, segment_id=TEXT, segment_description=TEXT)
)
SOURCE_REGISTRY = InputTable("source_registry", REGISTRY_SCHEMA)

# The legacy loader's live table. It has the target schema, but its data has never been validated.
LEGACY_CONSENTS = InputTable("legacy_consents", TARGET_SCHEMA)
RUN_LOG = InputTable("run_log", LOG_ENTRY_SCHEMA)
