"""Contact validation and consent rules shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    md5,
    octet_length,
    regexp_like,
    when,
)

from optledger.functions.text import ColumnOrName, upper_trim, is_blank
from optledger.model import BUSINESS_KEY, OPT_IN, OPT_OUT

# Accepted consent flag values, ignoring case and surrounding spaces.
YES_NO = {"Y": OPT_IN, "N": OPT_OUT}
YES_NO_TRUE_FALSE = {"Y": OPT_IN, "N": OPT_OUT, "TRUE": OPT_IN, "FALSE": OPT_OUT}


def parse_consent_flag(
    flag: ColumnOrName, mapping: Mapping[str, str], if_blank: str
) -> Column:
    """Map a consent flag to a decision, returning null for unrecognized values."""
    normalized_flag = upper_trim(flag)
    decision = when(is_blank(flag), if_blank)
    for outcome in (OPT_IN, OPT_OUT):
        flag_values = [
            value
            for value, mapped_outcome in mapping.items()
            if mapped_outcome == outcome
        ]
        decision = decision.when(normalized_flag.isin(flag_values), outcome)
    return decision


def is_valid_phone(phone: ColumnOrName) -> Column:
    """Check whether a string consists of exactly 10 or 11 digits."""
    return regexp_like(phone, lit(r"\A[0-9]{10,11}\z"))


def has_phone_length(phone: ColumnOrName) -> Column:
    """Check for a length of 10 or 11. Equivalent to `is_valid_phone` for digit-only strings."""
    return octet_length(phone).isin(10, 11)


def is_valid_email(address: ColumnOrName) -> Column:
    """Check whether a string has more than 5 characters and exactly one `@`, which is neither first nor last."""
    return (length(address) > 5) & regexp_like(address, lit(r"\A[^@]+@[^@]+\z"))


def business_key_hash() -> Column:
    """Return the MD5 hash of the `|`-delimited business key columns, for use by external systems.

    Internal jobs join on the four columns instead, since a `|` within a value makes the hash ambiguous.
    """
    return md5(concat_ws("|", *BUSINESS_KEY))
