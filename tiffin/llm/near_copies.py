"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Exact duplicates are removed first. Texts whose signatures match on an entire band share a bucket.
The resulting clusters are the same as if every pair in every bucket were verified, but the pairs
are never enumerated:

1. Each text is compared with the hub of each of its buckets. The hub is the member that shares
   buckets with the most other texts, making it the most central in its group. This links most of a
   group of near-duplicates, however large, with about one comparison per member.
2. Buckets that still span multiple clusters are grouped into pools by their minimum cluster label.
   Within each pool, texts outside the largest cluster are compared with all other texts.

Both steps run in bounded-size tiles, which emit only edges that merge two clusters. The cost of
step 2 is proportional to the pool size times the number of texts outside its largest cluster, and
is distributed over as many tiles as needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tiffin.llm import tasks
from tiffin.llm.shingles import Shingles
from tiffin.llm.tasks import Columns
from tiffin.llm.words import mix64
from tiffin.operators.components import connected_components
from tiffin.operators.lookup import lookup_join
from tiffin.operators.ranking import top_n_per_key
from tiffin.session import Scratch, materialize

_EDGE_SCHEMA = "one long, other long"
# ``edition`` is the text hash, which distinguishes rows with the same id but different text.
_ROW_KEY = ("doc_id", "edition")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and tiling settings for near-duplicate detection.

    Texts are near-duplicates if their ``shingle_words``-grams have a similarity of at least
    ``threshold``. A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s**band_slots)**bands``: with the defaults, 6e-5 at 0.8 and 3e-11 at 0.9. Each tile holds
    two blocks of texts of about ``block_bytes`` each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    block_bytes: int = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Clustering is transitive and ignores case and whitespace differences. Texts without words match
    only if they are identical, and null texts never match. Rows with a null id are not clustered
    and get a null ``class_id``. Duplicate rows each produce an output row, and rows with the same id
    but different text are clustered independently. Empty input gives empty output. Other columns
    are ignored.
    """
    with Scratch() as scratch:
        class_id = F.when(F.col("doc_id").isNotNull(), F.col("first.doc_id"))
        return scratch.keep(
            _assign_clusters(docs, config).select("doc_id", class_id.alias("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    If several rows in a cluster have that id, only one is kept. A shared id alone does not make
    rows duplicates. Rows with a null id or null text are never treated as duplicates.
    """
    hash_col = tasks.temp_column_name()
    rank_col = tasks.temp_column_name()
    with Scratch() as scratch:
        rows_df = _assign_clusters(docs, config).filter("doc_id IS NOT NULL")
        flagged_df = rows_df.groupBy(
            *_ROW_KEY, (F.struct(*_ROW_KEY) != F.col("first")).alias("goes")
        ).count()
        duplicates_df = (
            flagged_df.filter("goes OR count > 1")
            .drop("count")
            .toDF("doc_id", hash_col, "goes")
        )
        duplicates_df = scratch.keep(duplicates_df)
    keyed_df = docs.withColumn(hash_col, _text_hash())
    join_keys = ["doc_id", hash_col]
    deduped_df = keyed_df.join(duplicates_df, join_keys, "left_anti")
    repeated_keys_df = duplicates_df.filter("NOT goes")
    if not repeated_keys_df.isEmpty():
        rows_df = keyed_df.join(repeated_keys_df, join_keys, "left_semi")
        deduped_df = deduped_df.union(
            top_n_per_key(rows_df, join_keys, [F.desc("text")], 1, rank_col).drop(
                rank_col
            )
        )
    return deduped_df.select(*[F.col(f"`{name}`") for name in docs.columns])


def _text_hash() -> Column:
    return F.xxhash64("text").alias("edition")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key (id and text hash) and its cluster's minimum key as ``first``."""
    signatures_df = materialize(_compute_signatures(docs, config))
    valid_df = signatures_df.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    distinct_df = top_n_per_key(
        valid_df, ["digest"], [F.asc(name) for name in _ROW_KEY], 1
    ).drop("place")
    # The generated ids depend on partitioning, so materialize them before they are used.
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    roots_df = _link_near_duplicates(docs, distinct_df, config)

    linked_df = roots_df.union(
        roots_df.selectExpr("root AS node", "root").distinct()
    ).join(distinct_df, "node")
    min_keys_df = linked_df.groupBy("root").agg(
        F.min(F.struct(*_ROW_KEY)).alias("first")
    )
    min_key = F.coalesce("first", F.struct(*_ROW_KEY)).alias("first")
    labelled_df = _with_cluster_labels(distinct_df, roots_df).withColumnRenamed(
        "label", "root"
    )
    clusters_df = lookup_join(labelled_df, min_keys_df, "root", "left").select(
        "digest", min_key
    )
    return lookup_join(signatures_df, clusters_df, "digest", "left").select(
        *_ROW_KEY, min_key
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_slots = config.bands * config.band_slots

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles(batch["text"], config.shingle_words)
        slot_hashes = mix64(
            shingles.signatures(num_slots) + np.arange(num_slots, dtype=np.uint64)
        )
        buckets = (
            slot_hashes[shingles.counts > 0].reshape(-1, config.band_slots).sum(axis=1)
        )
        offsets = tasks.lengths_to_offsets((shingles.counts > 0) * config.bands)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        null_mask = batch["missing"].to_numpy(zero_copy_only=False)
        return {
            "doc_id": batch["doc_id"],
            "edition": batch["edition"],
            "digest": pa.array(
                [xxh3_128_digest(text) for text in texts], mask=null_mask
            ),
            "bytes": [len(text) + 8 * config.bands for text in texts],
            "buckets": pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
        }

    is_null = F.isnull("text").alias("missing")
    texts_df = docs.select(
        tasks.cast_id_to_long(), _text_hash(), tasks.text_of(), is_null
    )
    schema = "doc_id long, edition long, digest binary, bytes long, buckets array<long>"
    return tasks.map_slices(texts_df, hash_batch, schema)


def _link_near_duplicates(
    docs: DataFrame, distinct_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster ``root`` of each ``node`` that is not the minimum node in its cluster."""
    members_df = _get_shared_bucket_members(distinct_df)
    candidates_df = distinct_df.join(members_df.select("node").distinct(), "node")
    texts_df = docs.select(tasks.cast_id_to_long(), _text_hash(), tasks.text_of()).join(
        candidates_df, list(_ROW_KEY)
    )
    texts_df = top_n_per_key(texts_df, ["node"], [F.desc("text")], 1)
    texts_df = materialize(texts_df.select("node", "text", "buckets"))

    hub_pools_df = members_df.selectExpr(
        "pool", "node", "bytes", "node AS label", "node = pool AS probe"
    )
    edges_df = _verify_candidates(hub_pools_df.distinct(), texts_df, config)
    roots_df = connected_components(edges_df)

    non_hubs_df = _with_cluster_labels(
        members_df.filter("node != pool").drop("pool"), roots_df
    )
    label_ranges_df = non_hubs_df.groupBy("bucket").agg(
        F.min("label").alias("pool"), F.max("label").alias("last")
    )
    pooled_df = lookup_join(
        non_hubs_df, label_ranges_df.filter("pool < last").drop("last"), "bucket"
    )
    pooled_df = materialize(pooled_df.drop("bucket").distinct())
    sizes_df = pooled_df.groupBy("pool", "label").agg(F.sum("bytes").alias("bytes"))
    largest_df = sizes_df.groupBy("pool").agg(
        F.max(F.struct("bytes", "label")).label.alias("largest")
    )
    flagged_df = lookup_join(pooled_df, largest_df, "pool").withColumn(
        "probe", F.expr("label != largest")
    )
    return connected_components(
        roots_df.union(_verify_candidates(flagged_df.drop("largest"), texts_df, config))
    )


def _get_shared_bucket_members(distinct_df: DataFrame) -> DataFrame:
    """Return a row per member of each bucket with multiple texts, with its hub as ``pool``."""
    members_df = distinct_df.select(
        "node", "bytes", F.explode("buckets").alias("bucket")
    )
    bucket_sizes_df = members_df.groupBy("bucket").count().filter("count > 1")
    shared_df = materialize(lookup_join(members_df, bucket_sizes_df, "bucket"))
    degrees_df = shared_df.groupBy("node").agg(F.sum("count").alias("company"))
    hub = F.max(F.struct("company", "node")).node.alias("pool")
    hubs_df = shared_df.join(degrees_df, "node").groupBy("bucket").agg(hub)
    return materialize(lookup_join(shared_df.drop("count"), hubs_df, "bucket"))


def _with_cluster_labels(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots_df, "node", "left")
    return joined_df.withColumn("label", F.coalesce("root", "node")).drop("root")


def _verify_candidates(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each ``probe`` with the rest of its pool and return edges between matching labels.

    Each pool is split into blocks, with probe blocks numbered before non-probe blocks. A tile pairs
    a probe block with a later block. The tile that contains the first non-probe block also compares
    its probes with each other.
    """
    schema = tasks.arrow_schema(_EDGE_SCHEMA)
    block_bytes = config.block_bytes

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = _find_spanning_edges(tile, config)
        return pa.table(
            [[edge[0] for edge in edges], [edge[1] for edge in edges]], schema=schema
        )

    members_df = materialize(members_df)
    block_counts_df = members_df.groupBy("pool").agg(
        F.expr(
            f"least(count_if(probe), 1 + sum(if(probe, bytes, 0)) DIV {block_bytes}) AS probing"
        ),
        F.expr(
            f"least(count_if(!probe), 1 + sum(if(probe, 0, bytes)) DIV {block_bytes}) AS resting"
        ),
    )
    block_expr = "if(probe, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), resting))"
    partners_expr = "sequence(0, if(probe, probing + resting, probing) - 1)"
    blocks_df = (
        lookup_join(members_df, block_counts_df, "pool")
        .withColumn("block", F.expr(block_expr))
        .join(texts_df, "node")
    )
    tiles_df = blocks_df.withColumn("partner", F.explode(F.expr(partners_expr))).filter(
        "partner != block"
    )
    tiles_df = tiles_df.selectExpr(
        "pool",
        "least(block, partner) AS first",
        "greatest(block, partner) AS second",
        "block < partner AS asks",
        "block > partner OR partner = probing AS answers",
        "label",
        "buckets",
        "text",
    )
    return tiles_df.groupBy("pool", "first", "second").applyInArrow(
        verify_tile, _EDGE_SCHEMA
    )


def _find_spanning_edges(
    tile: pa.Table, config: SimilarityConfig
) -> list[tuple[int, int]]:
    shingles = Shingles(tile["text"].combine_chunks(), config.shingle_words)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    labels = tile["label"].to_numpy().copy()
    has_words = shingles.counts > 0
    is_candidate = tile["answers"].to_numpy() & has_words
    edges = []
    for probe in np.flatnonzero(tile["asks"].to_numpy() & has_words):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
        candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
        if len(candidates) > 1:
            candidates = shingles.possibly_similar(probe, candidates, config.threshold)
        for candidate in candidates:
            probe_label = labels[probe]
            candidate_label = labels[candidate]
            if probe_label != candidate_label and shingles.is_similar(
                probe, candidate, config.threshold
            ):
                edges.append((probe_label, candidate_label))
                labels[labels == candidate_label] = probe_label
    return edges
