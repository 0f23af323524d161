"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators import running
from tiffin.operators.lookup import lookup_join


def compute_group_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count``, ``mean``, ``median`` and ``max`` of a numeric column per group.

    Values and group keys must be non-null. The built-in ``median`` buffers a group's values in
    one task's memory. This instead counts each distinct value, ranks the values across tasks,
    and keeps only those at the middle ranks.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_times"))
    ranked_df = running.add_running_aggregates(
        counts_df, group_cols, [value_col], _below=running.running_sum("_times")
    )
    stats_df = ranked_df.groupBy(*group_cols).agg(
        F.sum("_times").alias("count"),
        F.expr(f"cast(sum({value_col} * _times) AS double) / sum(_times)").alias(
            "mean"
        ),
        F.max(value_col).cast("double").alias("max"),
    )
    middle_values_df = lookup_join(ranked_df, stats_df, group_cols).filter(
        "2 * _below <= count AND count <= 2 * (_below + _times)"
    )
    median = F.avg(value_col).cast("double").alias("median")
    return middle_values_df.groupBy(*group_cols, "count", "mean", "max").agg(median)
