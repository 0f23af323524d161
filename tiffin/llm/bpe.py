"""Byte-level BPE encoding and decoding, using a segment tree to select each merge."""

import json
import re
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tiffin.llm.merging import MergeTable
from tiffin.llm.tasks import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    text_of,
    with_computed_columns,
)
from tiffin.llm.tokens import TOKEN_ID_DTYPE, ChunkCache


def encode(docs_df: DataFrame, definition: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column of little-endian unsigned 32-bit token ids.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Added tokens found in the text, such
    as ``<|endoftext|>``, map to their ids. No tokens are inserted, and there is no padding or truncation.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are kept and
    empty input gives empty output. Other columns pass through, and an existing ``ids`` is replaced.
    """
    _check_supported(json.loads(definition))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"ids": _load_codec(definition).chunks.encode(batch["text"])}

    return with_computed_columns(docs_df, encode_batch, "ids binary", text_of())


def decode(df: DataFrame, definition: str) -> DataFrame:
    """Decode ``ids``, including added tokens, into a ``text`` column, replacing any existing one.

    Null or empty ``ids`` produce an empty string. Out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. Other columns pass through.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"text": _decode(batch["ids"], definition)}

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    return with_computed_columns(df, decode_batch, "text string", ids)


def encode_and_decode(docs_df: DataFrame, definition: str) -> DataFrame:
    """Add ``ids`` as ``encode`` does, plus a ``decoded`` column with the result of decoding them.

    This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    _check_supported(json.loads(definition))

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = _load_codec(definition).chunks.encode(batch["text"])
        return {"ids": ids, "decoded": _decode(ids, definition)}

    return with_computed_columns(
        docs_df, round_trip_batch, "ids binary, decoded string", text_of()
    )


def _decode(ids: pa.Array, definition: str) -> list[str]:
    token_bytes = _build_token_bytes(definition)
    data, offsets = to_byte_buffer(ids)
    decoded, ends = to_byte_buffer(
        token_bytes.take(data.view(TOKEN_ID_DTYPE).clip(max=len(token_bytes) - 1))
    )
    texts = from_byte_buffer(
        decoded, ends[offsets // TOKEN_ID_DTYPE.itemsize]
    ).to_pylist()
    return [text.decode(errors="replace") for text in texts]


class _Codec:
    """Lookup tables for encoding. The tokenizers library is used only for pre-tokenization."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        merges = tokenizer["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array([vocab[symbol] for symbol in _build_byte_symbols()])
        self._added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self.chunks = ChunkCache(self._encode, self._added)

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        symbols = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        lengths, position = [], 0
        for text in texts.to_numpy(zero_copy_only=False):
            for index, segment in enumerate(self._added_pattern.split(text)):
                num_bytes = len(segment.encode())
                if index % 2:
                    # Collapse an added token's bytes into a single-symbol pre-token.
                    symbols[position] = self._added[segment]
                    keep_mask[position + 1 : position + num_bytes] = False
                    lengths.append(1)
                else:
                    lengths += [
                        len(pre_token)
                        for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                    ]
                position += num_bytes
        ids, starts = self._merges.apply(
            symbols[keep_mask], np.array(lengths, np.int64)
        )
        ends = np.searchsorted(np.flatnonzero(keep_mask)[starts], offsets)
        return from_byte_buffer(
            ids.astype(TOKEN_ID_DTYPE), ends * TOKEN_ID_DTYPE.itemsize
        )


def _build_byte_symbols() -> list[str]:
    """Map each byte to its vocabulary symbol: itself if printable in Latin-1, else from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = count(0x100)
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> _Codec:
    return _Codec(json.loads(definition))


@lru_cache(maxsize=1)
def _build_token_bytes(definition: str) -> pa.Array:
    """Return each token's bytes, indexed by id, with a trailing empty entry for unknown ids."""
    tokenizer = json.loads(definition)
    symbol_to_byte = {
        ord(symbol): byte for byte, symbol in enumerate(_build_byte_symbols())
    }
    bytes_by_id = {
        token_id: token.translate(symbol_to_byte).encode("latin-1")
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
