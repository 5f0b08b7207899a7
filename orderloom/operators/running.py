"""Ranks and running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a group.

    ``combine`` merges two partial aggregates, either of which may be null.
    """

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    looks_ahead: bool = False

    def window(self, group_by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        ordered_window = Window.partitionBy(*group_by).orderBy(*map(direction, order))
        return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)


def running_row_number() -> RunningAggregate:
    """Return an aggregate that computes the 1-based row number within each group."""
    return RunningAggregate(
        F.sum, lambda one, other: _null_safe_add(one, other) + 1, F.lit(1)
    )


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, _null_safe_add, value)


def sum_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, _null_safe_add, value, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value)


def min_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, looks_ahead=True)


def with_running(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like a window over ``group_by``, without forcing each group into one task.

    Rows are range-partitioned evenly. One window runs within each partition, a second runs over
    the partition totals, and the results are combined. ``order`` must be unique within a group.
    """
    # Range bounds are sampled, so materialize to ensure both branches see the same partitioning.
    partitioned = rows.repartitionByRange(*group_by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_stretch", F.struct(*group_by, "_range")
    )

    partition_totals = partitioned.groupBy(*group_by, "_range").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    cumulative_totals = partition_totals.select(
        F.struct(*group_by, "_range").alias("_stretch"),
        *[
            spec.aggregate(name)
            .over(spec.window(group_by, ["_range"]))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ],
    )
    return partitioned.join(cumulative_totals, "_stretch").select(
        *rows.columns,
        *[
            spec.combine(
                F.col(f"_carried_{name}"),
                spec.aggregate(spec.value).over(spec.window(["_stretch"], order)),
            ).alias(name)
            for name, spec in aggregates.items()
        ],
    )
