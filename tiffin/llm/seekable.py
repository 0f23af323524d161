"""Reader and writer for the Zstandard seekable format.

A file contains a sequence of independent frames, a skippable frame with JSON metadata, and the seek
table. The table stores each frame's compressed size, decompressed size and checksum (the low 32
bits of the XXH64 of its content). A standard ``zstd -d`` outputs only the data frames' content.
"""

import json
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tiffin.llm.tasks import lengths_to_offsets

# Magic numbers and record layouts of the format.
_SKIPPABLE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames fails validation."""


class FrameWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.size = 0

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: dict) -> None:
        """Write the metadata frame and the seek table."""
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        payload = compressor.compress(json.dumps(metadata).encode())
        self._write(_HEADER.pack(_SKIPPABLE_MAGIC, len(payload)) + payload, b"")
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        self.size += len(frame)


class FrameReader:
    """Random-access frame reader. Frame ``i`` begins at decompressed offset ``starts[i]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._bytes(footer_start, _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end in a seek table")
        table_start = footer_start - num_frames * _ENTRY.size
        seek_table = np.frombuffer(
            self._bytes(table_start, footer_start - table_start), "<u4"
        ).reshape(-1, 3)
        self._positions = lengths_to_offsets(seek_table[:, 0]).tolist()
        self.starts = lengths_to_offsets(seek_table[:, 1])
        self._checksums = seek_table[:, 2]
        if self._positions[-1] != table_start - _HEADER.size:
            raise CorruptFileError("the seek table does not add up to the file's size")
        self._decompressor = zstandard.ZstdDecompressor()
        self.description = json.loads(self._decompress(num_frames - 1, _HEADER.size))

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its size and checksum. No other frame is read."""
        content = self._decompress(frame_index)
        expected = (
            self.starts[frame_index + 1] - self.starts[frame_index],
            self._checksums[frame_index],
        )
        if (len(content), _checksum(content)) != expected:
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def _decompress(self, frame_index: int, skip_bytes: int = 0) -> bytes:
        start = self._positions[frame_index] + skip_bytes
        end = self._positions[frame_index + 1]
        try:
            return self._decompressor.decompress(self._bytes(start, end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error

    def _bytes(self, position: int, size: int) -> bytes:
        if position < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._stream.seek(position)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
