"""Tests for partitioning groups of rows across tasks."""

import pytest
from pyspark.sql import functions as F

from tiffin.llm import tasks


def create_grouped_df(spark, num_groups):
    return spark.range(3 * num_groups).selectExpr(f"int(id % {num_groups}) AS group")


@pytest.mark.parametrize(
    ("groups", "least_per_task", "most_per_task"), [(3, 1, 1), (5000, 2, 64)]
)
def test_balances_partitions_without_splitting_groups(
    spark, groups, least_per_task, most_per_task
):
    partitioned_df = tasks.repartition_by_group(
        create_grouped_df(spark, groups), "group", groups
    )
    counts_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("group").alias("held")
    )
    group_counts = [row.held for row in counts_df.collect()]
    assert sum(group_counts) == groups and max(group_counts) - min(group_counts) <= 1
    assert least_per_task <= min(group_counts) and max(group_counts) <= most_per_task


def test_group_by_after_repartition_avoids_second_shuffle(spark, capsys):
    partitioned_df = tasks.repartition_by_group(
        create_grouped_df(spark, 5000), "group", 5000
    )
    partitioned_df.groupBy("group").applyInArrow(
        lambda group: group, "group int"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
