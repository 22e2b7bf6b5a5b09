"""The seven consent feeds. Each retains every delivered version of a record with its `landed_at` timestamp."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, when
from pyspark.sql.types import DecimalType

from optledger.functions.consent import (
    YES_NO,
    YES_NO_TRUE_FALSE,
    parse_consent_flag,
    has_phone_length,
)
from optledger.functions.text import digits, format_decimal
from optledger.functions.times import (
    TAG_SCALES,
    parse_load_tag,
    timestamp_literal,
    parse_timestamp,
)
from optledger.model import BOOLEAN, TEXT, TIME, LONG, shape
from optledger.sources.tables import InputTable


@dataclass(frozen=True)
class Feed(InputTable):
    """An input table of consent records.

    `load_column` records when the source loaded or updated a row, as a timestamp, a timestamp string
    or an integer load tag. The other fields describe column roles for audits.
    """

    source_id: int
    load_column: str
    phone_columns: tuple[str, ...] = ()
    area_code_column: str | None = None
    email_column: str | None = None
    time_text_columns: tuple[str, ...] = ()
    flag_columns: tuple[str, ...] = ()
    flag_meanings: Mapping[str, str] = field(
        default_factory=YES_NO_TRUE_FALSE.copy, compare=False
    )

    def load_time(self) -> Column:
        """Return the load timestamp, or null if it is missing or cannot be parsed."""
        column = col(self.load_column)
        data_type = self.schema[self.load_column].dataType
        if data_type == LONG:
            return parse_load_tag(self.load_column)
        return parse_timestamp(column) if data_type == TEXT else column

    def may_be_loaded_after(self, lower_bound: datetime) -> Column:
        """Build a conservative filter on the raw column that keeps every row loaded after `lower_bound`.

        Unlike a filter on the parsed timestamp, this supports predicate pushdown, so Parquet can use
        its statistics to skip old row groups.
        """
        column = col(self.load_column)
        data_type = self.schema[self.load_column].dataType
        iso_date = lower_bound.date().isoformat()
        if data_type == LONG:
            tag_prefix = int(f"{iso_date.replace('-', '')}{lower_bound:%H%M%S}")
            *smaller_scales, max_scale = TAG_SCALES
            ranges = (
                column.between(tag_prefix * scale, 10**14 * scale)
                for scale in smaller_scales
            )
            return reduce(operator.or_, ranges, column >= 10**13 * max_scale)
        if data_type == TEXT:
            # Padded and month-first timestamp strings sort before "13".
            return (column >= iso_date) | (column < "13")
        return column > timestamp_literal(lower_bound)

    def phone_texts(self) -> list[Column]:
        """Return each phone column as a string, prefixed with the area code if that is stored separately."""
        phones = [
            format_decimal(col(name)) if self._is_numeric(name) else col(name)
            for name in self.phone_columns
        ]
        return (
            [concat_ws("", self.area_code_column, phone) for phone in phones]
            if self.area_code_column
            else phones
        )

    def phone_digits(self) -> list[Column]:
        """Extract the digits from each phone column. Numeric values with a fractional part are invalid and yield null."""
        return [
            digits(
                when(~phone.contains("."), phone) if self._is_numeric(name) else phone
            )
            for name, phone in zip(self.phone_columns, self.phone_texts())
        ]

    def dialable_phones(self, df: DataFrame) -> DataFrame:
        """Explode the phone columns into one row per `phone` with 10 or 11 digits."""
        return df.withColumn("phone", explode(array(*self.phone_digits()))).filter(
            has_phone_length("phone")
        )

    def decision(self, flag: Column | str, if_blank: str) -> Column:
        """Map one of this feed's permission flags to a consent decision; null for unrecognized values."""
        return parse_consent_flag(flag, self.flag_meanings, if_blank)

    def _is_numeric(self, name: str) -> bool:
        return isinstance(self.schema[name].dataType, DecimalType)


PRIVACY_REQUESTS = Feed(
    "privacy_requests",
    shape(
        misc1=TEXT,
        email_address=TEXT,
        area_code=TEXT,
        phone_number=TEXT,
        misc2=TEXT,
        misc3=TEXT,
        load_date=TEXT,
        etl_tag_upd=LONG,
        landed_at=TIME,
    ),
    source_id=1,
    load_column="etl_tag_upd",
    phone_columns=("phone_number",),
    area_code_column="area_code",
    email_column="email_address",
    time_text_columns=("misc3", "load_date"),
)

DNC_PHONES = Feed(
    "dnc_phones",
    shape(
        dnc_phone_id=TEXT,
        phone_number=TEXT,
        dnc_list=TEXT,
        start_date=TEXT,
        expired_date=TEXT,
        dnc_etl_tag_upd=LONG,
        landed_at=TIME,
    ),
    source_id=2,
    load_column="dnc_etl_tag_upd",
    phone_columns=("phone_number",),
    time_text_columns=("start_date", "expired_date"),
)

EXTERNAL_LEADS = Feed(
    "external_leads",
    shape(
        external_lead_id=TEXT,
        email=TEXT,
        home_phone=TEXT,
        work_phone=TEXT,
        cell_phone=TEXT,
        phone_opt_in=TEXT,
        email_opt_in=TEXT,
        sms_opt_in=TEXT,
        source=TEXT,
        source_timestamp=TEXT,
        etl_insert_date=TIME,
        landed_at=TIME,
    ),
    source_id=3,
    load_column="etl_insert_date",
    phone_columns=("home_phone", "work_phone", "cell_phone"),
    email_column="email",
    time_text_columns=("source_timestamp",),
    flag_columns=("phone_opt_in", "email_opt_in", "sms_opt_in"),
)

TEXTING_PERMISSIONS = Feed(
    "texting_permissions",
    shape(
        id=TEXT,
        tmphone_number__c=TEXT,
        tmopt_in_for__c=TEXT,
        tm_opt_in_text_message__c=TEXT,
        tmsource__c=TEXT,
        tmsource_id__c=TEXT,
        tmopt_out_date__c=TEXT,
        tmreceived_date__c=TEXT,
        lastmodifieddate=TIME,
        landed_at=TIME,
    ),
    source_id=4,
    load_column="lastmodifieddate",
    phone_columns=("tmphone_number__c",),
    time_text_columns=("tmopt_out_date__c", "tmreceived_date__c"),
)

BRAND_PROFILES = Feed(
    "brand_profiles",
    shape(
        profile_id=TEXT,
        feed=TEXT,
        e_mail=TEXT,
        h_phone=TEXT,
        a_phone=TEXT,
        phone_opt_in=TEXT,
        email_opt_in=TEXT,
        marketing_opt_in=TEXT,
        load_date=TEXT,
        ssk=TEXT,
        landed_at=TIME,
    ),
    source_id=5,
    load_column="load_date",
    phone_columns=("h_phone", "a_phone"),
    email_column="e_mail",
    time_text_columns=("load_date",),
    flag_columns=("phone_opt_in", "email_opt_in", "marketing_opt_in"),
    deliveries=("MAIN", "TAP"),
    lacking={"TAP": ("email_opt_in", "marketing_opt_in")},
    main_delivery="MAIN",
)

LOAN_CONTACTS = Feed(
    "loan_contacts",
    shape(
        record_id=TEXT,
        feed=TEXT,
        phone=DecimalType(38, 8),
        permission_to_call_ind=TEXT,
        permission_to_text_ind=TEXT,
        last_update_date=TIME,
        landed_at=TIME,
    ),
    source_id=6,
    load_column="last_update_date",
    phone_columns=("phone",),
    flag_columns=("permission_to_call_ind", "permission_to_text_ind"),
    flag_meanings=YES_NO,
    deliveries=("ADDRESS", "TELECOMS"),
)

SMS_MESSAGES = Feed(
    "sms_messages",
    shape(
        subscriberid=TEXT,
        mobile=TEXT,
        sharedkeyword=TEXT,
        shortcode=TEXT,
        outbound=BOOLEAN,
        actiondatetime=TIME,
        modifieddatetime=TIME,
        landed_at=TIME,
    ),
    source_id=7,
    load_column="modifieddatetime",
    phone_columns=("mobile",),
)

FEEDS = (
    PRIVACY_REQUESTS,
    DNC_PHONES,
    EXTERNAL_LEADS,
    TEXTING_PERMISSIONS,
    BRAND_PROFILES,
    LOAN_CONTACTS,
    SMS_MESSAGES,
)
