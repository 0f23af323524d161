"""Data skew tests: a dominant row or id is distributed across tasks without data loss."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa

from tiffin.llm import packing, queries, token_files

DOCUMENT_SCHEMA = "doc_id long, text string"


def test_packs_all_duplicate_rows_without_group_skew(spark, monkeypatch):
    monkeypatch.setattr(packing, "_COPIES_PER_RUN", 700)
    rows = (
        [(None, None)] * 1400
        + [(7, "the same")] * 1600
        + [(n, f"row {n}") for n in range(300)]
    )
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    encoder = queries.load_training_encoder()

    pieces = packing.pack_documents(docs, encoder, group_pieces=100).collect()

    encoded = encoder.encode(pa.array([text or "" for _, text in rows])).to_pylist()
    expected = Counter(
        (doc_id, ids) for (doc_id, _), ids in zip(rows, encoded, strict=True)
    )
    assert Counter((piece.doc_id, piece.ids) for piece in pieces) == expected
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(rows)
    num_groups = len(rows) // 100
    assert (
        max(Counter(piece.sequence_id % num_groups for piece in pieces).values()) < 200
    )
    repacked = packing.pack_documents(
        docs.repartition(3), encoder, group_pieces=100
    ).collect()
    assert Counter(repacked) == Counter(pieces)


def test_null_id_rows_are_written_in_order_across_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, f"text {n}") for n in range(900)] + [
        (n, "named") for n in range(100)
    ]
    path = str(tmp_path / "tokens")
    encoder = queries.load_training_encoder()

    token_files.write_token_files(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), path, encoder
    )

    docs_per_file = Counter(
        row.file for row in spark.read.parquet(f"{path}/documents").collect()
    )
    assert max(docs_per_file.values()) < 300
    texts = sorted(text for _, text in rows[:900]) + ["named"] * 100
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    starts = accumulate((len(ids) // 4 for ids in encoded[:-1]), initial=0)
    stored = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [(row.start, row.ids) for row in stored] == list(
        zip(starts, encoded, strict=True)
    )
