"""Skew-resistant ordered window functions.

A standard window sends all rows for a key to one task, and a single test handset may account for
a third of all messages. This module samples the data to find hot keys and choose range boundaries
within their sort order. Each slice between two boundaries becomes its own window partition, and
values are carried across slices through a summary with one row per slice. Results are exact for
any boundaries; the sample only affects how balanced the slices are. With no hot keys there are
no boundaries, and the plan is the same as for a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    desc_nulls_first,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from optledger.operators.frames import with_computed_once
from optledger.operators.keyed import join_lookup
from optledger.storage.scratch import keep

SLICE_ROWS_SETTING = "spark.optledger.window.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slices grow beyond the configured size rather than exceed this many boundaries. This bounds the sample
# sorted by a single task and all broadcast data: the hot keys, the boundaries and the summary.
MAX_SLICE_BOUNDARIES = 16_384
_SAMPLES_PER_SLICE = 20
_MIN_SLICES = 8
# A key far smaller than a shuffle partition cannot cause a straggler, so finer slices only add overhead.
_SLICES_PER_PARTITION = 8
_ADAPTIVE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, 0)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)

_last_non_null = partial(last, ignorenulls=True)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries stored in one row: the sorted `points`, and the `hot_keys` with their index ranges."""

    lists: DataFrame
    most_per_key: int
    has_ties: bool

    def point(self, index: Column) -> Column:
        return get(self.lists.select("points").scalar(), index)

    def slices(self) -> DataFrame:
        ranges = self.lists.select(inline("hot_keys"))
        return ranges.select(
            "_first_cut", explode(sequence("_first_cut", "_end_cut")).alias("_slice")
        )


@dataclass(frozen=True)
class _CarrySpec:
    """Defines how a `value` is carried across slice boundaries.

    `per_slice` aggregates the non-null values in each slice, `over_slices` aggregates those results
    over the preceding slices in `direction` order, and `combine` merges that with a row's slice-local result.
    """

    value: Column
    per_slice: Column
    over_slices: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `key` and sorted by `order` ascending, nulls last. Nulls in the key compare equal.

    Each window function adds the column `name` to its input DataFrame. As in a standard window,
    rows that tie on all `order` columns have a nondeterministic order.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ) -> "SlicedWindow":
        """Eagerly choose boundaries from a sample of `df`, counting it first unless an approximate `size` is given.

        The fitted window works on any DataFrame with these columns, so it is best fitted on a
        plain scan, before joins and aggregations.
        """
        unsliced = cls(key, order)
        size = df.count() if size is None else size
        conf = df.sparkSession.conf
        slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        if size < slice_rows * _MIN_SLICES:
            return unsliced
        slice_samples = min(_SAMPLES_PER_SLICE, slice_rows)
        partitions = int(
            conf.get(_ADAPTIVE_PARTITIONS_SETTING, None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = slice_samples * min(
            size // slice_rows, partitions * _SLICES_PER_PARTITION, MAX_SLICE_BOUNDARIES
        )
        sample = (
            df.select(*key, *order)
            .sample(sample_size / size, seed=0)
            .limit(slice_samples * MAX_SLICE_BOUNDARIES)
        )
        return cls(key, order, unsliced._cut(sample, slice_samples))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into rows whose key fits in one task and rows with hot keys (None if no key is hot)."""
        if self.cuts is None:
            return df, None
        with_range = self._with_cut_range(df)
        is_hot = isnotnull("_first_cut")
        return with_range.filter(~is_hot).select(df.columns), with_range.filter(
            is_hot
        ).select(df.columns)

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's value (lag), or null for a key's first row."""
        return self._neighbour(df, name, value, lag, self._last_before)

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's value (lead), or null for a key's last row."""
        return self._neighbour(df, name, value, lead, self._first_after)

    def last_known(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null value up to and including the current row (forward fill)."""
        local = _last_non_null(value).over(
            self._within_slice().rowsBetween(*_FRAME_THROUGH_CURRENT)
        )
        return self._stitch(df, name, local, self._last_before(value))

    def next_known(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the first non-null value after the current row.

        Uses a preceding frame in reverse order, because Spark rescans an unbounded following frame for every row.
        """
        local = _last_non_null(value).over(
            self._within_slice(desc_nulls_first).rowsBetween(*_FRAME_BEFORE_CURRENT)
        )
        return self._stitch(df, name, local, self._first_after(value))

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null value up to and including the current row."""
        local = F.max(value).over(
            self._within_slice().rowsBetween(*_FRAME_THROUGH_CURRENT)
        )
        return self._stitch(
            df, name, local, _CarrySpec(value, F.max(value), F.max, greatest)
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum up to and including the current row, treating null as 0."""
        local = zeroifnull(
            F.sum(value).over(self._within_slice().rowsBetween(*_FRAME_THROUGH_CURRENT))
        )
        carry = _CarrySpec(
            value,
            F.sum(value),
            F.sum,
            lambda local_sum, carried: local_sum + zeroifnull(carried),
        )
        return self._stitch(df, name, local, carry)

    def _neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        shift_fn: Callable,
        carry_fn: Callable,
    ) -> DataFrame:
        # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in this slice.
        wrapped = struct(value.alias("value"))
        shifted = self._stitch(
            df, name, shift_fn(wrapped).over(self._within_slice()), carry_fn(wrapped)
        )
        return shifted.withColumn(name, col(name)["value"])

    def _last_before(self, value: Column) -> _CarrySpec:
        return _CarrySpec(value, max_by(value, self._place()), _last_non_null, coalesce)

    def _first_after(self, value: Column) -> _CarrySpec:
        return _CarrySpec(
            value, min_by(value, self._place()), _last_non_null, coalesce, desc
        )

    def _stitch(
        self, df: DataFrame, name: str, local: Column, carry: _CarrySpec
    ) -> DataFrame:
        """Combine each slice's `local` result with the value carried over from the key's other slices."""
        if self.cuts is None:
            return df.withColumn(name, local)
        sliced = self._with_slice(df)
        slice_key = ["_first_cut", "_slice"]
        contributing = sliced.filter(isnotnull("_first_cut") & carry.value.isNotNull())
        summaries = contributing.groupBy(*slice_key).agg(
            carry.per_slice.alias("_summary")
        )
        window = (
            Window.partitionBy("_first_cut")
            .orderBy(carry.direction("_slice"))
            .rowsBetween(*_FRAME_BEFORE_CURRENT)
        )
        carried = carry.over_slices("_summary").over(window).alias("_carried")
        carry_df = (
            self.cuts.slices()
            .join(summaries, slice_key, "left")
            .select(*slice_key, carried)
        )
        joined = sliced.join(broadcast(carry_df), slice_key, "left")
        return joined.select(
            *df.columns, carry.combine(local, col("_carried")).alias(name)
        )

    def _with_cut_range(self, df: DataFrame) -> DataFrame:
        """Add each hot key's boundary index range (`_first_cut`, `_end_cut`) to its rows."""
        if not self.key:
            return df.withColumns(
                {"_first_cut": lit(0), "_end_cut": lit(self.cuts.most_per_key)}
            )
        return join_lookup(
            df,
            broadcast(self.cuts.lists.select(inline("hot_keys"))),
            self.key,
            nulls_equal=True,
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_first_cut` and `_slice` to rows with hot keys, finding the slice by an unrolled binary search."""
        sliced = self._with_cut_range(df)
        sort_key = col("_place")
        slice_index = col("_slice")
        sliced = sliced.withColumns(
            {"_place": self._place(), "_slice": col("_first_cut")}
        )
        for bit in reversed(range(self.cuts.most_per_key.bit_length())):
            probe = slice_index + (2**bit - 1)
            is_after_probe = (probe < col("_end_cut")) & (
                self.cuts.point(probe)["place"] < sort_key
            )
            sliced = sliced.withColumn(
                "_slice", when(is_after_probe, probe + 1).otherwise(slice_index)
            )
        # Block predicate pushdown: a filter on `_slice` would grow severalfold with each search step.
        sliced = with_computed_once(sliced, "_slice", slice_index)
        return (self._deal_out_ties(sliced) if self.cuts.has_ties else sliced).drop(
            "_place", "_end_cut"
        )

    def _deal_out_ties(self, sliced: DataFrame) -> DataFrame:
        """Salt rows with the same sort key across multiple slices when there are enough to fill them.

        The assignment is materialized so that the summary and any retried tasks see the same slices.
        """
        slice_index = col("_slice")
        boundary = self.cuts.point(slice_index)
        on_boundary = (slice_index < col("_end_cut")) & (
            boundary["place"] == col("_place")
        )
        with_ties = sliced.withColumn(
            "_ties", when(on_boundary, boundary["ties"]).otherwise(1)
        ).drop("_place")
        offset = pmod(xxhash64(monotonically_increasing_id()), "_ties").cast("int")
        salted = keep(
            with_ties.filter("_ties > 1").withColumn("_slice", slice_index + offset)
        ).rows
        return with_ties.filter("_ties = 1").unionByName(salted).drop("_ties")

    def _cut(self, sample: DataFrame, slice_samples: int) -> _SliceBoundaries | None:
        """Choose a boundary every `slice_samples` sampled rows of each key, so small keys get none."""
        key_window = Window.partitionBy(*self.key)
        boundaries = (
            sample.withColumn("_n", row_number().over(self._within_slice()))
            .select(*self.key, self._place().alias("place"), "_n")
            .filter(col("_n") % slice_samples == 0)
            .withColumn("_n", row_number().over(Window.orderBy(*self.key, "place")) - 1)
            .withColumn("ties", count("*").over(Window.partitionBy(*self.key, "place")))
            .withColumns(
                {
                    "_first_cut": F.min("_n").over(key_window),
                    "_end_cut": F.max("_n").over(key_window) + 1,
                }
            )
        )
        aggregated = boundaries.agg(
            sort_array(collect_list(struct("_n", "place", "ties"))).alias("points"),
            collect_set(struct(*self.key, "_first_cut", "_end_cut")).alias("hot_keys"),
            F.max(col("_end_cut") - col("_first_cut")).alias("per_key"),
            F.max("ties").alias("ties"),
        )
        aggregated, _, metrics = keep(
            aggregated, per_key=F.max("per_key"), ties=F.max("ties")
        )
        return (
            _SliceBoundaries(aggregated, metrics["per_key"], metrics["ties"] > 1)
            if metrics["per_key"]
            else None
        )

    def _place(self) -> Column:
        """Build a struct sort key for `order`, adding null flags because structs would otherwise sort nulls first."""
        return struct(
            *(
                part
                for name in self.order
                for part in (isnull(name).alias(f"no_{name}"), name)
            )
        )

    def _within_slice(self, direction: Callable = asc_nulls_last) -> WindowSpec:
        partition_cols = [*self.key, "_slice"] if self.cuts else self.key
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))
