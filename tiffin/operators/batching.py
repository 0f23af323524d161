"""Split a long sequence into consecutive batches, keeping tied rows in the same batch.

Each batch boundary depends on the previous one, so a naive approach needs one pass per batch.
Instead, the sequence is split into blocks of bounded size. Each block computes the exit point of
the chain of boundaries for every possible entry point. These skip pointers form a much shorter
sequence of the same kind, which is solved recursively to find each block's actual entry point.
Five levels of recursion cover a hundred billion rows in batches of ten thousand.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators import running
from tiffin.session import materialize


def assign_batch_numbers(
    counts_df: DataFrame,
    group_col: str,
    order_col: str,
    batch_size: int,
    batches_per_block: int = 32,
) -> DataFrame:
    """Add a 1-based ``batch`` number and ``previous_end``, the previous batch's last position.

    ``counts_df`` has one row per ``group_col`` and ``order_col`` value, with a row ``count``.
    Each batch is filled in ``order_col`` order until it has at least ``batch_size`` rows.
    """
    ranges_df = running.add_running_aggregates(
        counts_df, [group_col], [order_col], _before=running.running_sum("count")
    )
    ranges_df = ranges_df.selectExpr("*", "_before + count AS _last")
    nodes_df = ranges_df.selectExpr(
        group_col, "_before", "_last", f"_last + {batch_size} AS _target"
    )
    max_group_size = ranges_df.agg(F.max("_last")).first()[0] or 0

    def find_successors(block_pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        block_pdf = block_pdf.sort_values("_last", ignore_index=True)
        return block_pdf, np.searchsorted(block_pdf["_last"], block_pdf["_target"])

    def build_skip_pointers(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf, successors = find_successors(block_pdf)
        entry_idx = np.flatnonzero(
            block_pdf["_before"] < block_pdf["_block_start"] + batch_size
        )
        exit_idx = entry_idx.copy()
        while (in_block := successors[exit_idx] < len(block_pdf)).any():
            exit_idx[in_block] = successors[exit_idx[in_block]]
        return block_pdf.iloc[entry_idx].assign(
            _target=block_pdf["_target"].to_numpy()[exit_idx]
        )

    def mark_batch_ends(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf, successors = find_successors(block_pdf)
        path = list(np.flatnonzero(block_pdf["_is_end"]))
        while path and successors[path[-1]] < len(block_pdf):
            path.append(successors[path[-1]])
        return block_pdf.iloc[path].assign(_is_end=True)

    def find_batch_ends(level_df: DataFrame, block_size: int) -> DataFrame:
        level_df = level_df.withColumn(
            "_block_start", F.expr(f"(_last - 1) DIV {block_size} * {block_size}")
        )
        if block_size >= max_group_size:
            seeded_df = level_df.selectExpr(
                "*", f"_before < {batch_size} AND {batch_size} <= _last AS _is_end"
            )
        else:
            pointers_df = level_df.groupBy(group_col, "_block_start").applyInPandas(
                build_skip_pointers, level_df.schema
            )
            entries_df = find_batch_ends(
                materialize(pointers_df), block_size * batches_per_block
            )
            seeded_df = level_df.join(entries_df, [group_col, "_last"], "left").fillna(
                False
            )
        marked_df = seeded_df.groupBy(group_col, "_block_start").applyInPandas(
            mark_batch_ends, seeded_df.schema
        )
        return marked_df.select(group_col, "_last", "_is_end")

    batch_ends_df = find_batch_ends(nodes_df, batch_size * batches_per_block)
    numbered_df = running.add_running_aggregates(
        ranges_df.join(batch_ends_df, [group_col, "_last"], "left"),
        [group_col],
        [order_col],
        _ended=running.running_sum(F.col("_is_end").cast("int")),
        previous_end=running.running_max(F.when(F.col("_is_end"), F.col(order_col))),
    )
    return numbered_df.select(
        *counts_df.columns, (F.col("_ended") + 1).alias("batch"), "previous_end"
    )
