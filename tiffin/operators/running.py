"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tiffin.session import materialize


class RunningAggregate(NamedTuple):
    """An aggregate function over ``value`` and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, initially 0."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of non-null values, initially null."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of non-null values, initially null."""
    return RunningAggregate(value, F.min, F.least)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add ``columns`` that aggregate each group's preceding rows, excluding the current row.

    A plain window would sort each group in a single task. This instead range-partitions the rows
    evenly, regardless of group boundaries, and runs a window within each partition. A group that
    spans partitions carries over the subtotal from its earlier ones. Ties in ``order_by`` are
    broken arbitrarily.
    """
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*group_cols) if group_cols else F.lit(0),
    }
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumns(
        helper_cols
    )
    # Range bounds come from sampling, so materialize the partitions before reading them twice.
    observation = Observation()
    partitioned_df = materialize(
        partitioned_df.observe(
            observation, F.expr("coalesce(max(_slice), 0) + 1 AS slices")
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*preceding_frame)
    )
    local_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    subtotals_df = partitioned_df.groupBy("_slice", "_group").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    carry = F.struct(
        *[
            spec.aggregate(name).over(carry_window).alias(name)
            for name, spec in columns.items()
        ]
    )
    carry_df = subtotals_df.select(
        "_slice",
        "_group",
        F.when(F.count("*").over(carry_window) > 0, carry).alias("_carry"),
    ).filter("_carry IS NOT NULL")

    result_cols = {
        name: spec.combine(
            F.col(f"_carry.{name}"), spec.aggregate(spec.value).over(local_window)
        )
        for name, spec in columns.items()
    }
    # Hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned_df = partitioned_df.repartitionById(
        observation.get["slices"], "_slice"
    )
    # Safe to broadcast: at most one row per shuffle partition, as only its first group has a carry.
    joined_df = repartitioned_df.join(
        F.broadcast(carry_df), ["_slice", "_group"], "left"
    )
    return joined_df.withColumns(result_cols).drop("_slice", "_group", "_carry")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in ``order_by`` order, for range-based pagination."""
    return add_running_aggregates(
        df, [], order_by, **{output_col: running_sum(F.lit(1))}
    )
