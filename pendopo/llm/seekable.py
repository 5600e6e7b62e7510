"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the file.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

from pendopo.llm.arrays import offsets_from_lengths

# Magic numbers, and struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries = []

    def add(self, content: bytes) -> int:
        """Write `content` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Random-access reader that loads the seek table once and decompresses frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        stream.seek(-footer_size, os.SEEK_END)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, stream.read(footer_size)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain seek table")
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        stream.seek(-footer_size - table_size, os.SEEK_END)
        sizes = np.frombuffer(stream.read(table_size), "<u4")
        self._starts = offsets_from_lengths(sizes[::2]).tolist()

    def read(self, frame_idx: int) -> bytes:
        start, stop = self._starts[frame_idx : frame_idx + 2]
        self._stream.seek(start)
        return zstandard.decompress(self._stream.read(stop - start))
