"""Tests for BPE, packing and token files against ``tokenizers`` and naive implementations."""

import io
import json
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    read_sample_table,
    load_sample_texts,
    unpack,
)
from tests.support.session import get_sample_folder
from tiffin.llm import bpe, packing, queries, seekable, token_files
from tiffin.llm.merging import MergeTable
from tiffin.llm.tokens import DocumentEncoder, id_bytes, read_tokenizer

BYTE_BPE = read_tokenizer("byte_bpe_50k.json")
WORD_BPE = read_tokenizer("word_bpe_49k.json")
BYTE_LIBRARY = Tokenizer.from_str(BYTE_BPE)
WORD_LIBRARY = Tokenizer.from_str(WORD_BPE)

FRAGMENTS = [*" \n\t\r\v  \u0085\x1c'<é́Σ1.", "s", "ll", "the", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


def closed_ids(text):
    return [*WORD_LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]


@given(st.lists(TEXT_STRATEGY, min_size=1))
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    array = pa.array(texts)
    for by_words in (False, True):
        encoded = DocumentEncoder(WORD_BPE, 2, by_words).encode(array)
        assert [unpack(ids) for ids in encoded.to_pylist()] == [
            closed_ids(text) for text in texts
        ]
    encoded = bpe._load_codec(BYTE_BPE).chunks.encode(array).to_pylist()
    assert [unpack(ids) for ids in encoded] == [
        BYTE_LIBRARY.encode(text).ids for text in texts
    ]


def naive_bpe_merge(symbols, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    symbols = list(symbols)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        (_, merged), i = min(candidates)
        symbols[i : i + 2] = [merged]
    return symbols


@pytest.mark.parametrize("pieces", [1, 5, 400])
def test_segment_tree_merge_matches_naive_bpe(pieces):
    for rng in map(random.Random, range(20)):
        pairs = rng.sample([(a, b) for a in range(5) for b in range(5)], 14)
        merges = [(*pair, rng.randrange(5)) for pair in pairs]
        symbol_lists = [
            rng.choices(range(3), k=rng.randrange(1, 40)) for _ in range(pieces)
        ]
        actual, _ = MergeTable(merges).apply(
            np.concatenate(symbol_lists), np.array(list(map(len, symbol_lists)))
        )
        assert actual.tolist() == sum(
            (naive_bpe_merge(piece, merges) for piece in symbol_lists), []
        )


def test_bpe_matches_reference_tokenizer_and_round_trips(spark):
    texts = load_sample_texts(spark)
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'mine' AS ids", "7 AS other"
    )
    rows = collect_sorted(bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE))
    assert [unpack(row.ids) for row in rows] == [
        BYTE_LIBRARY.encode(t or "").ids for t in texts
    ]
    assert [(row.text, row.other) for row in rows] == [
        (text or "", 7) for text in texts
    ]
    single_pass_rows = collect_sorted(bpe.encode_and_decode(docs, BYTE_BPE))
    assert [(row.ids, row.decoded) for row in single_pass_rows] == [
        (row.ids, row.text) for row in rows
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_400])) for _ in range(n)] for n in range(60)
    ]
    rows = [*enumerate(map(id_bytes, id_lists)), (60, None)]
    decoded = collect_sorted(
        bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), BYTE_BPE)
    )
    expected = [BYTE_LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in decoded] == [*expected, ""]


def test_bpe_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, ["a"]), WORD_BPE)


def naive_largest_differencing(lengths, num_bins):
    partitions = [[length] + [0] * (num_bins - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: max(sums) - min(sums))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending, strict=True)])
    return sorted(filter(None, partitions[0]))


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 90])
def test_largest_differencing_matches_naive_implementation(count):
    lengths = np.array(random.Random(count).sample(range(1, 10**12), 80))
    sums = np.bincount(packing.difference(lengths, count), lengths)
    assert sorted(sums) == naive_largest_differencing(lengths.tolist(), count)


def test_window_count_increases_until_all_pieces_fit():
    assert len(set(packing.assign_windows(np.array([4, 4, 4, 4, 4]), 10))) == 3


def assert_valid_packing(pieces, expected_ids, capacity):
    """Assert each token is packed once and sequences have no gaps. Return the padding ratio."""
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and 0 < piece.length == len(piece.ids) // 4
        )
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpack(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert ids_by_doc == expected_ids and max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@pytest.mark.parametrize(("capacity", "group_pieces"), [(4096, 4096), (256, 1000)])
def test_packing_places_every_token_once(spark, capacity, group_pieces):
    texts = load_sample_texts(spark)
    encoder = queries.load_training_encoder()

    def pack(num_partitions):
        docs = create_documents_df(spark, texts, num_partitions).selectExpr(
            "*", "1 AS start", "2 AS `group`"
        )
        return packing.pack_documents(
            docs, encoder, capacity, group_pieces=group_pieces
        ).collect()

    pieces = pack(3)
    assert (
        assert_valid_packing(pieces, dict(enumerate(map(closed_ids, texts))), capacity)
        < 0.02
    )
    assert sorted(pieces) == sorted(pack(5))


def test_packing_splits_documents_to_avoid_excess_padding(spark):
    texts = ["a " * 32] * 300
    pieces_df = packing.pack_documents(
        create_documents_df(spark, texts), queries.load_training_encoder(), 64
    )
    assert (
        assert_valid_packing(
            pieces_df.collect(), dict(enumerate(map(closed_ids, texts))), 64
        )
        < 0.02
    )


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    pieces = collect_sorted(
        packing.pack_documents(docs, queries.load_training_encoder())
    )
    assert [(piece.doc_id, piece.length) for piece in pieces] == [
        (None, 1),
        (1, 3),
        (1, 3),
    ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), id_bytes(ids))
        for sequence_id, offset, ids in placements
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = collect_sorted(
        packing.assemble_sequences(pieces_df, capacity=8, pad_id=9), "sequence_id"
    )
    assert [unpack(row.ids) for row in sequences] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    texts = load_sample_texts(spark)
    path = tmp_path_factory.mktemp("tokens") / "with space"
    docs = create_documents_df(spark, texts).selectExpr("*", "'x' AS file")
    token_files.write_token_files(
        docs, str(path), queries.load_training_encoder(), file_bytes=40_000
    )
    return path, [closed_ids(text) for text in texts]


def test_token_files_round_trip_and_ignore_orphaned_files(spark, dataset):
    path, expected = dataset
    files = sorted((path / "frames").iterdir())
    (path / "frames" / "99999999-000000-abandoned.zst").write_bytes(
        files[0].read_bytes()[:100]
    )
    rows = collect_sorted(token_files.read_token_files(spark, str(path)))
    assert [unpack(row.ids) for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected))][:-1]

    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(files) > 3 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        expected, []
    )


def test_reads_only_requested_documents(spark, dataset):
    path, expected = dataset
    requested_ids_df = spark.createDataFrame(
        [(0,), (57,), (57,), (None,), (10**6,)], "doc_id long"
    )
    rows = collect_sorted(
        token_files.read_token_files(spark, str(path), requested_ids_df)
    )
    assert [(row.doc_id, unpack(row.ids)) for row in rows] == [
        (0, [2]),
        (57, expected[57]),
    ]
    assert rows[1].start == sum(map(len, expected[:57]))


def test_token_files_preserve_edge_case_rows_and_never_overwrite(spark, tmp_path):
    rows = [(5, "b"), (5, "a"), (5, "a"), (None, "c"), (-3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = str(tmp_path / "odd")
    large_id_encoder = DocumentEncoder(WORD_BPE, end_id=70_000)
    token_files.write_token_files(docs, path, large_id_encoder)
    stored = token_files.read_token_files(spark, path).orderBy("start").collect()
    sorted_rows = [rows[3], rows[4], rows[1], rows[2], rows[0]]
    expected = [
        (doc_id, [*closed_ids(text)[:-1], 70_000]) for doc_id, text in sorted_rows
    ]
    assert [(row.doc_id, unpack(row.ids)) for row in stored] == expected
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, path, large_id_encoder)
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, str(tmp_path))


def test_corruption_is_detected_and_isolated_to_its_frame():
    payloads = [random.Random(seed).randbytes(100) for seed in range(3)]
    writer = seekable.FrameWriter(stream := io.BytesIO(), level=1)
    for payload in payloads:
        writer.add(payload)
    writer.finish({"note": json.dumps(None)})
    # Flip one bit in the middle frame to simulate corruption.
    corrupted = bytearray(stream.getvalue())
    corrupted[160] ^= 1
    reader = seekable.FrameReader(io.BytesIO(corrupted))
    assert [reader.read(0), reader.read(2)] == payloads[::2]
    with pytest.raises(seekable.CorruptFileError, match="checksum"):
        reader.read(1)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(seekable.CorruptFileError):
            seekable.FrameReader(io.BytesIO(truncated))


def test_stored_token_counts_and_checksums(spark):
    expected = [
        closed_ids(row.text)
        for row in collect_sorted(read_sample_table(spark, "documents"))
    ]
    rows = collect_sorted(queries.stored_tokens(spark, get_sample_folder("sf0.001")))
    digests = [(len(ids), zlib.crc32(id_bytes(ids))) for ids in expected]
    assert [(row.n_tokens, row.ids_crc32) for row in rows] == digests
