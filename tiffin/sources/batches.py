"""Cursor-based incremental reads, either unbounded or in size-limited batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_ntz_literal
from tiffin.operators.batching import assign_batch_numbers
from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize


def filter_after_id(df: DataFrame, cursor: int) -> DataFrame:
    """Return rows with an ``id`` greater than the cursor."""
    return df.filter(F.col("id") > cursor)


def filter_after_timestamp(versions: DataFrame, cursor: datetime) -> DataFrame:
    """Return document versions with an ``update_ts`` after the cursor, excluding nulls."""
    return versions.filter(F.col("update_ts") > timestamp_ntz_literal(cursor))


def get_next_id_batch(df: DataFrame, cursor: int, batch_size: int) -> DataFrame:
    """Return the first ``batch_size`` rows by id after the cursor, with ``next_cursor``."""
    pending = filter_after_id(df, cursor)
    upper_bound = _batch_upper_bound(pending, "id", batch_size)
    return pending.filter(F.col("id") <= upper_bound).withColumn(
        "next_cursor", upper_bound
    )


def get_next_document_batch(
    versions: DataFrame, cursor: datetime, batch_size: int
) -> DataFrame:
    """Return the earliest ``batch_size`` versions after the cursor, with ``next_cursor``.

    Versions tied on the last timestamp are included, because the next run starts strictly after
    that timestamp and would skip them. Duplicate versions count once.
    """
    pending = filter_after_timestamp(versions, cursor)
    upper_bound = _batch_upper_bound(
        pending.select("change_id", "update_ts").distinct(), "update_ts", batch_size
    )
    return (
        pending.filter(F.col("update_ts") <= upper_bound)
        .distinct()
        .withColumn("next_cursor", upper_bound)
    )


def plan_backfill(versions: DataFrame, cursor: datetime, batch_size: int) -> DataFrame:
    """Return one row per ``get_next_document_batch`` run needed to catch up from ``cursor``.

    ``versions`` is a ``Sources.version_log``; each of its sources is planned separately.
    """
    pending = materialize(filter_after_timestamp(versions, cursor))
    timestamp_counts = pending.groupBy("source", "update_ts").count()
    batch_numbers = assign_batch_numbers(
        timestamp_counts, "source", "update_ts", batch_size
    )
    return (
        lookup_join(pending, batch_numbers, ["source", "update_ts"])
        .groupBy(
            F.col("source").alias("workflow_key"),
            F.col("batch").cast("int").alias("run_number"),
        )
        .agg(
            F.coalesce(F.max("previous_end"), timestamp_ntz_literal(cursor)).alias(
                "cursor_before"
            ),
            F.max("update_ts").alias("cursor_after"),
            F.count("*").alias("versions"),
            F.count_distinct("object_id").alias("documents"),
        )
    )


def _batch_upper_bound(df: DataFrame, cursor_col: str, batch_size: int) -> Column:
    # In a top-N query, each task sends N values to a single merge task. The scan may have any
    # number of tasks, so repartition to one partition per core first to bound the merge input.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    batch_values = (
        df.select(cursor_col)
        .repartition(num_cores)
        .orderBy(cursor_col)
        .limit(batch_size)
    )
    return batch_values.agg(F.max(cursor_col)).scalar()
