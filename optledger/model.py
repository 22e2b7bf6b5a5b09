"""The consent data model: table schemas, keys, allowed values and sort orders for deduplication."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
LONG = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()

PHONE = "PHONE"
SMS = "SMS"
EMAIL = "EMAIL"
MEDIA = "MEDIA"
CHANNELS = (PHONE, SMS, EMAIL, MEDIA)
PHONE_CHANNELS = (PHONE, SMS)
MAIL_CHANNELS = (EMAIL, MEDIA)

MARKETING = "MARKETING"
TRANSACTIONAL = "TRANSACTIONAL"
ALL = "ALL"
COMMUNICATION_TYPES = (MARKETING, TRANSACTIONAL, ALL)

OPT_IN, OPT_OUT = "OPT-IN", "OPT-OUT"
DECISIONS = (OPT_IN, OPT_OUT)

# The business key identifies a consent. The upsert key identifies the source record that reported it.
# It excludes the contact, so a record whose phone number changes overwrites its own staging row.
# Both keys start with their most selective column to speed up sorting.
BUSINESS_KEY = ("object_key", "channel", "communication_type", "source_system_id")
UPSERT_KEY = ("source_identifier", "source_system_id", "channel", "communication_type")

# Only a change in one of these columns creates a new version in the history table.
CHECKED_COLUMNS = (
    "decision",
    "consent_start_date",
    "consent_end_date",
    "consumer_group",
)


def shape(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, followed by `columns` as nullable fields in the given order."""
    base_fields = base.fields if base else []
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


STAGING_SCHEMA = shape(
    object_key=TEXT,
    channel=TEXT,
    communication_type=TEXT,
    decision=TEXT,
    consent_start_date=TIME,
    consent_end_date=TIME,
    consumer_group=TEXT,
    source_identifier=TEXT,
    source_system_id=LONG,
    etl_timestamp=TIME,
)
HISTORY_SCHEMA = shape(STAGING_SCHEMA, valid_from=TIME, valid_to=TIME)
TARGET_SCHEMA = shape(STAGING_SCHEMA, active=BOOLEAN)

REGISTRY_SCHEMA = shape(
    source_system_id=LONG,
    source_description=TEXT,
    source_database=TEXT,
    source_schema=TEXT,
    source_table=TEXT,
    data_origin=TEXT,
    is_active=BOOLEAN,
    last_etl_update=TIME,
)

LOG_ENTRY_SCHEMA = shape(
    invocation_id=TEXT,
    node_id=TEXT,
    resource_type=TEXT,
    node_name=TEXT,
    status=TEXT,
    execution_seconds=DOUBLE,
    rows_affected=LONG,
    message=TEXT,
    logged_at=TIME,
)


def latest_consent_first() -> list[Column]:
    """Return the sort order within a business key: latest consent start first, taking precedence over load time."""
    return _build_sort_order(
        descending=("consent_start_date", "etl_timestamp", "source_identifier"),
        ascending=("decision", "consumer_group", "consent_end_date"),
    )


def latest_load_first() -> list[Column]:
    """Return the sort order within an upsert key: latest load of the source record first."""
    return _build_sort_order(
        descending=("etl_timestamp", "consent_start_date"),
        ascending=("object_key", "decision", "consumer_group", "consent_end_date"),
    )


def _build_sort_order(
    descending: tuple[str, ...], ascending: tuple[str, ...]
) -> list[Column]:
    return [*map(desc_nulls_last, descending), *map(asc_nulls_last, ascending)]
