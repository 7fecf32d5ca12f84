"""Skew-resistant window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, groups with hot keys are first
range-partitioned into slices. Windows run per slice, and one summary row per slice propagates the
result across slice boundaries. Without hot keys this is identical to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    rank,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from bronzeyard.core.frames import get_shuffle_partitions
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import find_hot_keys

_SLICE, _UNCUT = "_slice", -1


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated across slices."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    def wrap_in_struct(column: Column | str) -> Column:
        return named_struct(lit("value"), column)

    def within_slice(window: WindowSpec) -> Column:
        # Wrapping before the lag/lead would shuffle and sort a second copy of the value.
        has_neighbour = offset_fn(lit(True)).over(window)
        return when(has_neighbour, wrap_in_struct(offset_fn(value).over(window)))

    return Scan(
        within_slice=within_slice,
        summarize_slice=lambda sort_key: boundary_agg(wrap_in_struct(value), sort_key),
        across_slices=lambda summary, window: offset_fn(summary).over(window),
        merge=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag_scan(value: Column | str) -> Scan:
    """Build a scan for the previous row's value, which is null on a group's first row."""
    return _offset_scan(value, lag, max_by)


def lead_scan(value: Column | str) -> Scan:
    """Build a scan for the next row's value, which is null on a group's last row."""
    return _offset_scan(value, lead, min_by)


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum of a non-null column, including the current row."""
    return Scan(
        within_slice=lambda window: F.sum(value).over(_rows_through_current(window)),
        summarize_slice=lambda _: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            _rows_before_current(window)
        ),
        merge=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_max(value: Column | str, inclusive: bool = True) -> Scan:
    """Build a running maximum scan that ignores nulls. ``inclusive`` includes the current row."""
    frame = _rows_through_current if inclusive else _rows_before_current
    return Scan(
        within_slice=lambda window: F.max(value).over(frame(window)),
        summarize_slice=lambda _: F.max(value),
        across_slices=lambda summary, window: F.max(summary).over(
            _rows_before_current(window)
        ),
        merge=greatest,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared by ``group_ordered``. Chained scans share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def reordered_by(self, *order_by: str) -> "OrderedGroups":
        """Switch to sort columns consistent with the current order, e.g. to add a tiebreaker."""
        return replace(self, _order=order_by)

    def with_column(self, name: str, value: Column) -> "OrderedGroups":
        return replace(self, _rows=self._rows.withColumn(name, value))

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add a column for each scan."""
        if not self._is_cut:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            results = {
                n: s.merge(s.within_slice(window), lit(None)) for n, s in scans.items()
            }
            return replace(self, _rows=self._rows.withColumns(results))

        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        partial_df = self._rows.withColumns(
            {name: s.within_slice(window) for name, s in scans.items()}
        )
        # Safe to broadcast: at most one row per slice plus one per hot key, at any data size.
        carry_df = broadcast(self._carried_into_slices(scans))
        joined = partial_df.join(
            carry_df, struct(*self._keys, _SLICE) == col("_into"), "left"
        )
        results = {n: s.merge(col(n), col("_carried")[n]) for n, s in scans.items()}
        return replace(
            self, _rows=joined.withColumns(results).drop("_into", "_carried")
        )

    def _carried_into_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = (
            self._rows.where(col(_SLICE) != _UNCUT)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *[
                    scan.summarize_slice(sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = [
            s.across_slices(col(name), window).alias(name) for name, s in scans.items()
        ]
        return summaries.select(
            struct(*self._keys, _SLICE).alias("_into"),
            struct(*carry_cols).alias("_carried"),
        )


def group_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> OrderedGroups:
    """Group rows by ``keys``, sorted ascending by ``order_by``. Tie order is nondeterministic.

    With no keys, the whole DataFrame is one group and is always range-partitioned. ``skewed_like``
    is a DataFrame on which hot keys are cheaper to detect, such as one upstream of ``df``.
    """
    if not keys:
        partitioned_df = _range_partition(df, order_by).repartitionById(
            get_shuffle_partitions(df.sparkSession), _SLICE
        )
        return OrderedGroups(partitioned_df, keys, order_by, True)
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return OrderedGroups(df, keys, order_by, False)
    sliced_df = _range_partition(
        df.where(hot_keys.contain(keys)),
        [*keys, *order_by],
        sum(hot_keys.pieces.values()),
    )
    unsliced_df = df.where(~hot_keys.contain(keys)).withColumn(_SLICE, lit(_UNCUT))
    return OrderedGroups(sliced_df.unionByName(unsliced_df), keys, order_by, True)


def rank_descending(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a global rank by ``column`` descending, with nulls last and gaps after ties.

    Rows are ranked within slices and then offset. Ties can span slices, so each slice receives the
    number of preceding rows, their last value, and the offset of that value's first occurrence.
    """
    sliced_df = _range_partition(df, [desc(column)])
    value = struct(column)
    slice_window = Window.orderBy(_SLICE)
    value_counts = sliced_df.groupBy(_SLICE, value.alias("value")).count()
    last_value_offset = F.min(col("through") - col("tied")).over(
        Window.partitionBy("last")
    )
    slice_summary = struct("through", "last", "before_last")
    # One row per slice, regardless of data size.
    carry_df = (
        value_counts.groupBy(_SLICE)
        .agg(F.sum("count"), F.min("value"), min_by("count", "value"))
        .toDF(_SLICE, "rows", "last", "tied")
        .withColumn("through", F.sum("rows").over(slice_window))
        .withColumn("before_last", last_value_offset)
        .select(_SLICE, lag(slice_summary).over(slice_window).alias("_earlier"))
    )
    previous = col("_earlier")
    local_rank = rank().over(Window.partitionBy(_SLICE).orderBy(desc(column)))
    offset = when(value == previous["last"], previous.before_last).otherwise(
        previous.through
    )
    ranked_df = sliced_df.join(broadcast(carry_df), _SLICE).withColumn(
        output_col, zeroifnull(offset) + local_rank
    )
    return ranked_df.drop(_SLICE, "_earlier")


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows into numbered slices, materialized because range bounds are sampled.

    If ``num_slices`` is omitted, Spark chooses it from the data size. The source partition ID acts
    as a tiebreaker, so large runs of identical rows are split too.
    """
    partition_args = [] if num_slices is None else [num_slices]
    tagged_df = df.withColumn(_SLICE, spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*partition_args, *order_by, _SLICE)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
