"""The serving view: the cleaned layer consumed by campaigns and call centres.

The view is defined in SQL so it can be stored in a catalog for consumers that don't use this library.
It is pinned to one target version, so publishing copies no data and a held-back version is never exposed.
"""

from bisect import bisect_right
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, expr, isnull, struct, when

from optledger.model import BUSINESS_KEY
from optledger.storage.files import Journal
from optledger.storage.table import Table

_VALID_CONTACT_SQL = """CASE
    WHEN channel IN ('PHONE', 'SMS') THEN length(object_key) IN (10, 11)
    WHEN channel = 'EMAIL' THEN length(object_key) > 5 AND object_key RLIKE r'\\A[^@]+@[^@]+\\z'
    ELSE channel IS NOT NULL
END"""

# A blank decision defaults to opt-in for EMAIL and MEDIA, and to opt-out for PHONE and SMS. An end date
# that is null or at least ten years ahead means no expiry and is served as 9999-12-31.
# Broadcast the registry regardless of session config: shuffling by source would send all its rows to one task.
_VIEW_SQL = f"""
SELECT /*+ BROADCAST(sources) */
    object_key,
    channel,
    communication_type,
    CASE
        WHEN trim(decision) <> '' THEN decision
        WHEN channel IN ('EMAIL', 'MEDIA') THEN 'OPT-IN'
        WHEN channel IN ('PHONE', 'SMS') THEN 'OPT-OUT'
        ELSE decision
    END AS decision,
    consent_start_date,
    if(
        consent_end_date < TIMESTAMP_NTZ '{{now}}' + INTERVAL '10' YEAR, consent_end_date, TIMESTAMP_NTZ '9999-12-31'
    ) AS consent_end_date,
    consumer_group,
    source_identifier,
    source_system_id,
    source_description,
    source_database,
    source_schema,
    source_table,
    is_active AS source_is_active,
    last_etl_update AS source_last_update,
    etl_timestamp,
    active
FROM {{target}} AS consents
LEFT JOIN {{registry}} AS sources USING (source_system_id)
WHERE active AND {_VALID_CONTACT_SQL}
"""


def is_served() -> Column:
    """Return the view's filter predicate: the row is active and its contact is valid for its channel."""
    return expr(f"active AND {_VALID_CONTACT_SQL}")


def served(target: DataFrame, registry: DataFrame, now: datetime) -> DataFrame:
    """Run the serving view query against the given target and registry."""
    return target.sparkSession.sql(_VIEW_SQL, target=target, registry=registry, now=now)


def diff_views(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows `added`, `changed` or `removed` between two view snapshots, listing the changed columns.

    Values come from the new snapshot, or from the old one for removed rows. A published view has one
    row per business key, so the join has no hot key.
    """
    value_columns = [name for name in new.columns if name not in BUSINESS_KEY]
    old_df = old.select(*BUSINESS_KEY, struct(*value_columns).alias("old"))
    new_df = new.select(*BUSINESS_KEY, struct(*value_columns).alias("new"))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = concat_ws(
        ",",
        *(when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in value_columns),
    )
    change_metadata = {
        "change_type": change_type,
        "changed_columns": when(change_type == "changed", changed_columns),
    }
    return (
        old_df.join(new_df, list(BUSINESS_KEY), "full")
        .filter("NOT old <=> new")
        .withColumns({**change_metadata, "shown": coalesce("new", "old")})
        .select(
            *change_metadata,
            *(
                f"shown.{name}" if name in value_columns else name
                for name in new.columns
            ),
        )
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view: persistent if the name is schema-qualified, otherwise temporary."""
    view_modifier = "" if _is_schema_qualified(name) else "TEMPORARY"
    spark.sql(f"CREATE OR REPLACE {view_modifier} VIEW {name} AS {query}")


class ServingView:
    """The published view, which changes only when `publish` is called."""

    def __init__(self, path: str, name: str, target: Table, registry: Table):
        self.name = name
        self._target, self._registry = target, registry
        self._releases = Journal(target.spark, path)

    def publish(self, now: datetime) -> None:
        """Publish the current target and registry versions as a new release."""
        release = {
            "target": self._target.version().number,
            "registry": self._registry.version().number,
            "now": now.isoformat(),
        }
        self._releases.add(self.last_number() + 1, release)
        self.register()

    def last_number(self) -> int:
        """Return the latest release number. Releases start at 1; 0 is the empty view before the first release."""
        return self._releases.last_number()

    def number_at(self, as_of: datetime) -> int:
        """Return the number of the release that was live at `as_of`."""
        release_numbers = range(1, self.last_number() + 1)
        return bisect_right(
            release_numbers,
            as_of,
            key=lambda number: datetime.fromisoformat(self.release(number)["now"]),
        )

    def release(self, number: int | None = None) -> dict:
        """Return the table versions and publish time of a release, by default the latest."""
        number = self.last_number() if number is None else number
        return (
            self._releases.read(number)
            if number
            else {"target": 0, "registry": 0, "now": datetime.min.isoformat()}
        )

    def is_current(self) -> bool:
        """Return whether the latest target version is published rather than held back."""
        return self.release()["target"] == self._target.version().number

    def tables(self, number: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Read the target and registry at the versions pinned by a release."""
        release = self.release(number)
        return self._target.read(number=release["target"]), self._registry.read(
            number=release["registry"]
        )

    def read(
        self, now: datetime | None = None, *, number: int | None = None
    ) -> DataFrame:
        """Read the published rows, evaluating end dates against `now`, by default the publish time."""
        return served(
            *self.tables(number),
            now or datetime.fromisoformat(self.release(number)["now"]),
        )

    def changes(self, old: int | None = None, new: int | None = None) -> DataFrame:
        """Compare two releases with `diff_views`, by default the latest and the one before it."""
        new = self.last_number() if new is None else new
        return diff_views(
            self.read(number=max(new - 1, 0) if old is None else old),
            self.read(number=new),
        )

    def register(self) -> None:
        """Register the latest release as a SQL view under `self.name`."""
        if not _is_schema_qualified(self.name):
            self.read().createOrReplaceTempView(self.name)
            return
        release = self.release()
        target = self._target.as_sql(release["target"])
        registry = self._registry.as_sql(release["registry"])
        create_view(
            self._target.spark,
            self.name,
            _VIEW_SQL.format(target=target, registry=registry, now=release["now"]),
        )


def _is_schema_qualified(name: str) -> bool:
    return "." in name
