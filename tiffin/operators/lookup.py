"""Many-to-one joins that tolerate key skew on the many side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, avoiding straggler tasks.

    There is no broadcast hint because every dimension grows with the business. Spark broadcasts
    ``lookup_df`` while it is under the broadcast threshold; above it, adaptive query execution
    (AQE) splits skewed partitions as needed. AQE skips this optimization when an adjacent operator
    shares the join's partitioning, as the aggregation that deduplicates ``lookup_df`` does. Adding
    the sign of the key's hash to the join key forces a separate shuffle for the join and, unlike
    the full hash, adds almost nothing to the size of the shuffle files.
    """
    key_cols = [join_key] if isinstance(join_key, str) else list(join_key)
    hash_sign = F.hash(*key_cols) < 0
    joined_df = rows.withColumn("_key_hash", hash_sign).join(
        lookup_df.withColumn("_key_hash", hash_sign), [*key_cols, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``rows`` so that neither side has to fit in memory.

    Spark decides whether to broadcast from compressed file sizes, apportioned to columns by data
    type. Keys estimated at under 10 MB can produce a hash table of over 100 MB. That estimation
    error is too large for full tables that grow with the business.
    """
    return rows.hint("merge")
