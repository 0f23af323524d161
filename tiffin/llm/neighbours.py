"""Approximate nearest neighbour search by Euclidean distance over sharded, pruned graphs.

Rows are hash-partitioned by id into bounded-size shards, so dense regions and frequent vectors do
not cause skew. A separate graph is built for each shard. Every query block searches every shard,
and the per-shard results are merged.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.pruned_graph import NO_NODE, Graph, beam_search, build_graph
from tiffin.llm.tasks import lengths_to_offsets, expand_run_lengths
from tiffin.operators.ranking import top_n_per_key
from tiffin.session import materialize

# Wide enough for recall above 0.95 on a full shard of random, unstructured vectors.
SEARCH_BEAM_WIDTH = 128

_NODE_SCHEMA = (
    "shard int, size int, node int, vec_ids array<long>, vector array<double>, edges array<int>, "
    "is_entry boolean"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


class GraphIndex(NamedTuple):
    """Materialized graph ``nodes`` (one per distinct vector per shard) and the number of ``shards``."""

    nodes: DataFrame
    shards: int


def build_index(
    df: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    relaxation: float = 1.2,
) -> GraphIndex:
    """Build a graph index over ``vec_id`` and ``embedding``, with about ``shard_rows`` per shard.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a null
    or non-finite value. Identical vectors within a shard share a node, and duplicate rows count
    once. Empty input gives an empty index. Other columns are ignored.
    """
    tasks.prepare_session(df.sparkSession)
    num_shards = _parts(df, shard_rows)
    schema = tasks.arrow_schema(_NODE_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        vectors, row_to_node = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        members = np.unique(
            np.column_stack([row_to_node, shard["vec_id"].to_numpy()]), axis=0
        )
        graph = build_graph(vectors, degree, beam_width, relaxation)
        nodes = np.arange(len(vectors))
        edge_mask = graph.edges != NO_NODE
        columns = {
            "shard": shard["shard"][: len(nodes)],
            "size": shard["size"][: len(nodes)],
            "node": nodes,
            "vec_ids": _to_list_array(members[:, 1], np.bincount(members[:, 0])),
            "vector": _to_list_array(
                vectors.ravel(), np.full(len(nodes), vectors.shape[1])
            ),
            "edges": _to_list_array(graph.edges[edge_mask], edge_mask.sum(axis=1)),
            "is_entry": np.isin(nodes, graph.entries),
        }
        return pa.table(columns, schema)

    sharded_df = _filter_valid_vectors(df).withColumn(
        "shard", _hash_partition_id("vec_id", num_shards)
    )
    grouped = tasks.repartition_by_group(sharded_df, "shard", num_shards).groupBy(
        "shard", "size"
    )
    return GraphIndex(
        materialize(grouped.applyInArrow(build_shard, _NODE_SCHEMA)), num_shards
    )


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM_WIDTH,
    skip_own: bool = False,
    block_rows: int = 8192,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``vec_id`` and ``embedding`` in ``queries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in double
    precision. Ties go to the smaller id. With ``skip_own``, a query's own id is excluded from its
    results. Each task holds one shard and about ``block_rows`` queries at a time.

    Invalid queries (see ``build_index``) return no rows, and duplicate queries count once. A query
    is only compared with vectors of the same dimension, so it may get fewer than ``k`` results, or
    none.
    """
    num_blocks = _parts(queries, block_rows)
    schema = tasks.arrow_schema(_RESULT_SCHEMA)
    limit = k + skip_own

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        query_vectors = _to_matrix(query_block["vector"])
        graph = _load_graph(nodes)
        candidates = beam_search(graph, query_vectors, max(beam_width, limit))
        scores = np.column_stack(
            [
                np.sqrt(np.square(graph.vectors[node_ids] - query_vectors).sum(axis=1))
                for node_ids in candidates.T
            ]
        )
        query_idx, beam_idx = np.nonzero(candidates != NO_NODE)
        # Rows that share a vector are tied, so only the smallest ids can reach the top k.
        members = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, limit)
        members = members.take(candidates[query_idx, beam_idx])
        hit_idx = pc.list_parent_indices(members).to_numpy()
        query_idx, scores, ids = (
            query_idx[hit_idx],
            scores[query_idx, beam_idx][hit_idx],
            members.flatten().to_numpy(),
        )
        order = np.lexsort((ids, scores, query_idx))
        top_idx = order[expand_run_lengths(np.bincount(query_idx))[1] < limit]
        columns = [
            query_block["query_id"].take(query_idx[top_idx]),
            ids[top_idx],
            scores[top_idx],
        ]
        return pa.table(columns, schema=schema)

    queries_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumnRenamed("vec_id", "query_id")
    )
    queries_df = queries_df.withColumn("shard", _explode_partition_ids(index.shards))
    queries_df = queries_df.withColumn(
        "block", _hash_partition_id("query_id", num_blocks)
    )
    nodes_df = index.nodes.withColumn("block", _explode_partition_ids(num_blocks))
    keys = ("shard", "block", "size")
    results_df = (
        nodes_df.groupBy(*keys)
        .cogroup(queries_df.groupBy(*keys))
        .applyInArrow(search_shard, _RESULT_SCHEMA)
    )
    if skip_own:
        results_df = results_df.filter("query_id != vec_id")
    ranked_df = top_n_per_key(
        results_df, ["query_id"], [F.asc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    columns = (
        tasks.cast_id_to_long("vec_id"),
        vector.alias("vector"),
        F.size(vector).alias("size"),
    )
    return df.filter(is_valid).select(*columns)


def _parts(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, ceil(df.count() / rows_per_partition))


def _hash_partition_id(id_column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.ascontiguousarray(values)
    )


def _load_graph(nodes: pa.Table) -> Graph:
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    edges = np.full((len(nodes), max(degrees.max(), 1)), NO_NODE, np.int32)
    edges[expand_run_lengths(degrees)] = pc.list_flatten(nodes["edges"]).to_numpy()
    return Graph(
        _to_matrix(nodes["vector"]), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
    )
