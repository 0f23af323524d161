"""As-of and range joins that avoid a per-key Cartesian product.

A join with a range condition compares every pair of rows that share a key. These operators
instead union and sort both sides, then derive the result from running aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators import running


def as_of_join(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to its key's latest change at or before ``time_col``, or to nulls if none.

    Both sides must have ``key_cols`` and a non-null ``time_col``. Ties between changes are broken
    by comparing their remaining columns in order and taking the greatest.
    """
    value_cols = [
        name for name in changes_df.columns if name not in (*key_cols, time_col)
    ]
    timeline_df = df.select(
        *key_cols, time_col, F.struct("*").alias("_row")
    ).unionByName(
        changes_df.select(
            *key_cols, time_col, F.struct(time_col, *value_cols).alias("_change")
        ),
        allowMissingColumns=True,
    )
    # The hash acts as a salt, spreading rows with the same key and time across several tasks.
    order_by = [time_col, F.isnull("_change"), F.xxhash64("_row")]
    filled_df = running.add_running_aggregates(
        timeline_df, key_cols, order_by, _found=running.running_max("_change")
    )
    return filled_df.filter("_change IS NULL").select(
        "_row.*", *[f"_found.{name}" for name in value_cols]
    )


def count_events_between(
    df: DataFrame,
    events_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Add the count and earliest time of each key's events between ``start`` and ``end``.

    Rows in ``df`` must be distinct, and both bounds are inclusive. The output columns are
    ``events`` and ``first_at``. The count is the number of events at or after ``start`` minus the
    number after ``end``.
    """
    # In descending time order, ties sort as end, event, start, which makes both bounds inclusive.
    end_kind, event_kind, start_kind = 0, 1, 2
    bounds = F.array(
        F.struct(start.alias(time_col), F.lit(start_kind).alias("_kind")),
        F.struct(end.alias(time_col), F.lit(end_kind).alias("_kind")),
    )
    timeline_df = df.select(
        *key_cols, F.struct(*df.columns).alias("_row"), F.inline(bounds)
    ).unionByName(
        events_df.select(*key_cols, time_col, F.lit(event_kind).alias("_kind"))
        .groupBy(*key_cols, time_col, "_kind")
        .count(),
        allowMissingColumns=True,
    )
    cumulative_df = running.add_running_aggregates(
        timeline_df,
        key_cols,
        [F.desc(time_col), "_kind", F.xxhash64("_row")],
        _later=running.running_sum("count"),
        _next=running.running_min(
            F.when(F.col("_kind") == event_kind, F.col(time_col))
        ),
    )
    counts_df = (
        cumulative_df.filter("_row IS NOT NULL")
        .groupBy("_row")
        .agg(
            F.expr(f"sum(if(_kind = {start_kind}, _later, -_later))").alias("events"),
            F.expr(f"min(if(_kind = {start_kind}, _next, NULL))").alias("_next"),
        )
    )
    return counts_df.selectExpr(
        "_row.*", "events", "if(events > 0, _next, NULL) AS first_at"
    )
