"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Format constants. A seek table consists of a header, one entry per frame, and a footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=3)

    def append(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        header = struct.pack(_HEADER, _TABLE_MAGIC, len(self._entries) + len(footer))
        self._stream.write(header + self._entries + footer)


class FrameReader:
    """Reads individual frames from a seekable stream. ``sizes`` holds each frame's uncompressed size."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._bytes(file_size - _FOOTER_BYTES, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError("The file does not end with a seek table.")
        table_start = file_size - _FOOTER_BYTES - n_frames * _ENTRY_BYTES
        entries = np.frombuffer(
            self._bytes(table_start, n_frames * _ENTRY_BYTES), "<u4"
        ).astype(np.int64)
        compressed_sizes, self.sizes, self._checksums = entries.reshape(-1, 3).T
        self._offsets = np.r_[0, np.cumsum(compressed_sizes)]
        if self._offsets[-1] + _HEADER_BYTES != table_start:
            raise CorruptFileError("The seek table does not match the file's length.")

    def read(self, frame_idx: int) -> bytes:
        """Decompress one frame and verify its checksum, without reading any other frame."""
        start, end = self._offsets[frame_idx : frame_idx + 2].tolist()
        try:
            content = self._decompressor.decompress(self._bytes(start, end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_idx} cannot be decompressed."
            ) from error
        if (len(content), _checksum(content)) != (
            self.sizes[frame_idx],
            self._checksums[frame_idx],
        ):
            raise CorruptFileError(f"Frame {frame_idx} does not match its checksum.")
        return content

    def _bytes(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is shorter than its seek table.")
        self._stream.seek(start)
        return self._stream.read(size)
