"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard tool can
still decompress the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Writes frames to a stream. ``finish`` appends the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Append ``content`` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end with a plain seek table")
        seek_table = file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
