"""String normalization helpers. Only U+0020 counts as a space, and only 0-9 count as digits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_like,
    regexp_replace,
    trim,
    upper,
)

ColumnOrName = Column | str


def digits(text: ColumnOrName) -> Column:
    """Remove all non-digit characters. Phone numbers are stored in this format."""
    return regexp_replace(text, "[^0-9]+", "")


def has_digit(text: ColumnOrName) -> Column:
    """Check whether a string contains a digit. Cheaper than `digits` because it stops at the first match."""
    return regexp_like(text, lit("[0-9]"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or all spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def upper_trim(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, normalizing flags and keywords for comparison."""
    return upper(trim(text))


def format_decimal(number: Column) -> Column:
    """Format a decimal in plain notation, dropping the fractional part if it is all zeros.

    Unlike `cast`, `try_cast` never uses scientific notation when ANSI mode is off.
    """
    return regexp_replace(number.try_cast("string"), r"\.0+$", "")
