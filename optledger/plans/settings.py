"""Configuration for a single build run."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame

# A source id, a collection of ids, or None for all sources.
SourceSelection = int | Collection[int] | None

# The heavy sources (do-not-call lists, loans) run daily, the light ones (leads, texting, stops) hourly.
DAILY_SOURCES = (2, 6)
HOURLY_SOURCES = (3, 4, 7)
SOURCE_PRESETS: Mapping[str, SourceSelection] = {
    "all": None,
    "daily": DAILY_SOURCES,
    "hourly": HOURLY_SOURCES,
}


@dataclass(frozen=True)
class Reload:
    """Sources to reload from a fixed start time instead of their watermarks.

    `start` is a single time for the selected `sources`, or a time per source id. Dates are treated as midnight.
    """

    start: date | Mapping[int, date] | None = None
    sources: SourceSelection = None

    def __post_init__(self) -> None:
        if _to_source_ids(self.sources) is not None and not isinstance(
            self.start, date
        ):
            raise ValueError("reload sources go with a single reload date")

    @property
    def per_source(self) -> dict[int, datetime]:
        """The reload start time of each explicitly listed source."""
        if isinstance(self.start, Mapping):
            return {
                source_id: _to_datetime(start)
                for source_id, start in self.start.items()
            }
        return {
            source_id: _to_datetime(self.start)
            for source_id in _to_source_ids(self.sources) or ()
        }

    @property
    def for_all(self) -> datetime | None:
        """The start time if the reload applies to all sources, otherwise None."""
        return (
            _to_datetime(self.start)
            if isinstance(self.start, date) and self.sources is None
            else None
        )

    def start_of(self, source_id: int) -> datetime | None:
        """Return a source's reload start time, or None if it uses its watermark."""
        return self.per_source.get(source_id, self.for_all)


@dataclass(frozen=True)
class BuildSettings:
    """Settings for a single run.

    Attributes:
        run_time: timestamp for new history versions and log rows; also the current time for the views.
        sources: sources to load. Other feeds are not read, but their existing rows are still checked.
        reload: watermark overrides. Ignored on an initial load or a full refresh, which load everything anyway.
        full_refresh: overwrite the loaded sources' staging rows and rebuild the target. History is preserved.
        load_new_sources: fully load a source that has no watermark; otherwise it is skipped.
        skip_broken_sources: treat a source whose input is missing a column as absent instead of failing.
        store_failures: write target rows that fail a check to a table for review.
        invocation_id: identifies the run in the log; generated if omitted.
        fill_in: populates newly added columns when an older staging row opens a history version.
    """

    run_time: datetime
    sources: SourceSelection = None
    reload: Reload = field(default_factory=Reload)
    full_refresh: bool = False
    load_new_sources: bool = False
    skip_broken_sources: bool = False
    store_failures: bool = False
    invocation_id: str | None = None
    fill_in: Callable[[DataFrame], DataFrame] | None = None

    def selected(self, known_ids: Collection[int]) -> set[int]:
        """Return the selected source ids. Raise on unknown ids, since a typo would silently load nothing."""
        selected_ids = _to_source_ids(self.sources)
        if unknown_ids := {*(selected_ids or ()), *self.reload.per_source} - set(
            known_ids
        ):
            raise ValueError(f"unknown sources: {sorted(unknown_ids)}")
        return set(known_ids) if selected_ids is None else selected_ids


def _to_source_ids(selection: SourceSelection) -> set[int] | None:
    if isinstance(selection, str):
        raise TypeError(
            f"sources are an id, a collection of ids or None, not the text {selection!r}"
        )
    if selection is None:
        return None
    return {selection} if isinstance(selection, int) else set(selection)


def _to_datetime(value: date) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)
