"""Top-N selection and deduplication by key.

Spark plans a filter on ``row_number`` as a window group limit that also runs before the shuffle.
Each input partition emits only its own top rows per key, so a hot key never overloads one task.
Unlike ``max_by`` over a struct, this form allows column pruning down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``."""
    return top_n_per_key(
        df, key_cols, [F.desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")
