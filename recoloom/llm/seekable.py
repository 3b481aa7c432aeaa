"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from recoloom.operators.arrays import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Constants and layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = "<II"  # magic, payload size in bytes
TABLE_ENTRY = "<II"  # a frame's compressed and decompressed size
TABLE_FOOTER = "<IBI"  # number of frames, flags, magic


class FrameWriter:
    """Appends frames to a binary stream."""

    def __init__(self, sink: BinaryIO, level: int):
        self.sink = sink
        self.compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self.compressor.compress(content)
        self.sink.write(frame)
        self.entries.append(struct.pack(TABLE_ENTRY, len(frame), len(content)))
        return len(self.entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        table = b"".join(self.entries) + struct.pack(
            TABLE_FOOTER, len(self.entries), 0, SEEKABLE_MAGIC
        )
        self.sink.write(struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Provides random access to individual frames of a stream written by :class:`FrameWriter`."""

    def __init__(self, source: BinaryIO):
        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(TABLE_FOOTER)
        footer_start = source.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            TABLE_FOOTER, self._read(footer_start, footer_size)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a seek table")
        table_size = n_frames * struct.calcsize(TABLE_ENTRY)
        entries = struct.iter_unpack(
            TABLE_ENTRY, self._read(footer_start - table_size, table_size)
        )
        self.offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def _read(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content. A corrupt frame fails its checksum and raises."""
        start, end = self.offsets[index : index + 2]
        return self.decompressor.decompress(self._read(start, end - start))
