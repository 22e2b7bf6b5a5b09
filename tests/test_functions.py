"""Tests for the column expressions. All phone numbers, addresses and malformed strings are synthetic."""

import re
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from optledger.functions.consent import (
    YES_NO,
    YES_NO_TRUE_FALSE,
    parse_consent_flag,
    is_valid_phone,
    is_valid_email,
)
from optledger.functions.text import digits, is_blank, format_decimal
from optledger.functions.times import (
    truncate_to_hour,
    hours_between,
    parse_load_tag,
    timestamp_literal,
    next_midnight,
    parse_timestamp,
)
from optledger.model import TEXT, TIME, LONG, shape
from tests.samples import parse_datetime, make_df


def evaluate(spark, expression, inputs, data_type=TEXT) -> dict:
    """Evaluate an expression over column `x` and return a dict mapping each input to its result."""
    return dict(
        make_df(spark, shape(x=data_type), *({"x": value} for value in inputs))
        .select("x", expression)
        .collect()
    )


def test_digits_extracts_ascii_digits_in_order(spark):
    expected = {
        "(290) 555-0100 x12": "290555010012",
        "+1 290": "1290",
        "２９０": "",
        "none": "",
        None: None,
    }
    assert evaluate(spark, digits("x"), expected) == expected


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {None: True, "": True, "   ": True, "\t": False, " ": False, " a": False}
    assert evaluate(spark, is_blank("x"), expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_format_decimal_strips_only_all_zero_fraction(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "2905550100": "2905550100",
        "100": "100",
        "0": "0",
        "-7.25": "-7.25000000",
        "0.00000001": "0.00000001",
    }
    expected = {Decimal(number): formatted for number, formatted in cases.items()}
    assert (
        evaluate(spark, format_decimal(col("x")), expected, DecimalType(38, 8))
        == expected
    )


def test_parse_timestamp_accepts_supported_formats(spark):
    expected = {
        "2026-01-05": parse_datetime("2026-01-05"),
        " 02/29/2024 ": parse_datetime("2024-02-29"),
        "2026-03-08 02:30:00": parse_datetime("2026-03-08 02:30"),
        "2026-01-05T10:00:00.25": parse_datetime("2026-01-05 10:00:00.25"),
        "0001-01-01": datetime.min,
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    assert evaluate(spark, parse_timestamp("x"), expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "n/a",
        "2025",
        "2025-02-30",
        "31/12/2025",
        "2026-1-5",
        "0000-01-01",
        "2026-01-05\n",
    ]
    inputs += [
        "2026-01-05 10:00",
        "2026-01-05 23:59:60",
        "2026-01-05T10:00:00Z",
        "2026-01-05 10:00:00.1234567",
    ]
    assert evaluate(spark, parse_timestamp("x"), inputs) == dict.fromkeys(inputs)


def parse_with_python(text: str) -> datetime | None:
    normalized = text.strip(" ")
    if us_date_match := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", normalized):
        normalized = "{2}-{0}-{1}".format(*us_date_match.groups())
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?",
        normalized,
        re.ASCII,
    ):
        with suppress(ValueError):
            return datetime.fromisoformat(normalized)
    return None


TIMESTAMP_LIKE_STRINGS = strategies.from_regex(
    r" ?([0-9]{4}-[01][0-9]-[0-3][0-9]|[01][0-9]/[0-3][0-9]/[0-9]{4})"
    r"([ Tt][0-2][0-9]:[0-6][0-9]:[0-6][0-9](\.[0-9]{0,7})?)?[ Z]?",
    fullmatch=True,
)


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=strategies.lists(TIMESTAMP_LIKE_STRINGS, min_size=30))
def test_parse_timestamp_matches_python_reference(spark, texts):
    assert evaluate(spark, parse_timestamp("x"), texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parse_load_tag_uses_first_fourteen_digits(spark):
    valid_tags = [
        20260102030405,
        20260102030405123,
        202601020304059999,
        2026010203040599999,
    ]
    invalid_tags = [
        None,
        0,
        -1,
        20260102,
        -20260102030405,
        20262102030405123,
        20260230030405123,
        20260102030460123,
    ]
    expected = dict.fromkeys(
        valid_tags, parse_datetime("2026-01-02 03:04:05")
    ) | dict.fromkeys(invalid_tags)
    assert evaluate(spark, parse_load_tag("x"), expected, LONG) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = timestamp_literal(parse_datetime("2026-03-08 02:30"))
    expressions = [
        truncate_to_hour(dst_gap_ts),
        next_midnight(dst_gap_ts),
        hours_between(timestamp_literal(parse_datetime("2026-03-08")), dst_gap_ts),
    ]
    assert tuple(spark.range(1).select(expressions).first()) == (
        parse_datetime("2026-03-08 02:00"),
        parse_datetime("2026-03-09"),
        2.5,
    )


def test_next_midnight_advances_one_day_from_midnight(spark):
    assert evaluate(spark, next_midnight(col("x")), ["2026-01-01"], TIME) == {
        parse_datetime("2026-01-01"): parse_datetime("2026-01-02")
    }


@pytest.mark.parametrize(
    ("meanings", "spelled_out"), [(YES_NO_TRUE_FALSE, "OPT-IN"), (YES_NO, None)]
)
def test_parse_consent_flag_returns_decision_default_or_null(
    spark, meanings, spelled_out
):
    expected = {
        " y ": "OPT-IN",
        "N": "OPT-OUT",
        "true": spelled_out,
        None: "default",
        " ": "default",
        "U": None,
    }
    assert (
        evaluate(spark, parse_consent_flag("x", meanings, "default"), expected)
        == expected
    )


def test_is_valid_phone_requires_exactly_ten_or_eleven_digits(spark):
    valid = ["2905550100", "12905550100"]
    invalid = ["290555010", "129055501000", "2905550100\n", "290-555-010", ""]
    assert evaluate(spark, is_valid_phone("x"), valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_is_valid_email_requires_min_length_and_single_inner_at_sign(spark):
    valid = ["ab@c.d", "😀😀@x.y"]
    invalid = [
        "a@b.c",
        "😀@x.y",
        "@mail.example",
        "ann.mail@",
        "a@b@mail.example",
        "nobody",
    ]
    assert evaluate(spark, is_valid_email("x"), valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
