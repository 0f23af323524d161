"""Integer surrogate key generation without a sequence or a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_BUCKETS = 65_536


def assign_surrogate_keys(
    df: DataFrame, key_cols: Sequence[str], id_offset: Column
) -> DataFrame:
    """Fill every null ``id`` with a unique integer greater than ``id_offset``.

    ``df`` must have one row per key. Keys are hashed into buckets that are numbered independently:
    the n-th key in bucket k gets ``id_offset + n * _NUM_BUCKETS + k``. This needs one balanced
    shuffle and no counting pass. The ids have gaps and depend only on which keys are new, so a
    retried task or a rerun of the load assigns the same ids.
    """
    bucket_window = Window.partitionBy("_lane").orderBy(
        F.asc_nulls_first("id"), *key_cols
    )
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_BUCKETS)) + 1)
        .withColumn(
            "id",
            F.coalesce("id", id_offset + row_index * _NUM_BUCKETS + F.col("_lane")),
        )
        .drop("_lane")
    )
