"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard reader can decompress
the file as a single stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Seek table constants and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes``; a record never spans frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self.n_bytes = 0
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self.n_bytes += len(frame)
        sizes = len(frame), len(self._pending)
        self._entries.append(struct.pack(_ENTRY, *sizes, _checksum(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Loads the seek table once, then reads any frame with a single seek."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        entry_bytes = struct.calcsize(_ENTRY)
        file.seek(max(file.seek(0, 2) - footer_bytes, 0))
        footer = file.read(footer_bytes).rjust(footer_bytes)
        self.n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums")
        file.seek(-footer_bytes - self.n_frames * entry_bytes, 2)
        self._entries = list(
            struct.iter_unpack(_ENTRY, file.read(self.n_frames * entry_bytes))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        self._file.seek(self._starts[index])
        content = self._decompressor.decompress(
            self._file.read(compressed_size), decompressed_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} does not match its checksum")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
