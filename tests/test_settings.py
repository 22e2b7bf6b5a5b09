"""Tests for source selection and reload settings."""

from datetime import date

import pytest

from optledger.plans.settings import BuildSettings, Reload
from tests.samples import parse_datetime

DAY = date(2026, 1, 1)
NOW = parse_datetime("2026-07-01")
MIDNIGHT = parse_datetime("2026-01-01")


@pytest.mark.parametrize(
    ("reload", "starts"),
    [
        pytest.param(Reload(), [None, None, None], id="none"),
        pytest.param(Reload(DAY), [MIDNIGHT] * 3, id="all"),
        pytest.param(Reload(DAY, 2), [None, MIDNIGHT, None], id="one"),
        pytest.param(Reload(DAY, [1, 3]), [MIDNIGHT, None, MIDNIGHT], id="list"),
        pytest.param(Reload(DAY, []), [None, None, None], id="empty list"),
        pytest.param(Reload({1: DAY, 2: NOW}), [MIDNIGHT, NOW, None], id="map"),
    ],
)
def test_reload_applies_to_specified_sources(reload, starts):
    assert [reload.start_of(source) for source in (1, 2, 3)] == starts


@pytest.mark.parametrize("start", [None, {1: DAY}])
def test_reload_sources_require_single_date(start):
    with pytest.raises(ValueError, match="single reload date"):
        Reload(start, [1])


@pytest.mark.parametrize(
    ("choice", "selected"), [(None, {1, 2, 3}), (2, {2}), ([1, 3], {1, 3}), ([], set())]
)
def test_source_selection_supports_all_single_id_or_list(choice, selected):
    settings = BuildSettings(NOW, choice)
    assert settings.selected([1, 2, 3]) == selected


@pytest.mark.parametrize(
    "settings", [BuildSettings(NOW, 10), BuildSettings(NOW, reload=Reload(DAY, 10))]
)
def test_unknown_source_is_rejected(settings):
    with pytest.raises(ValueError, match=r"unknown sources: \[10\]"):
        settings.selected([1, 2, 3])


def test_string_is_rejected_as_source_list():
    with pytest.raises(TypeError):
        BuildSettings(NOW, "12").selected([1, 2, 12])
