"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so ``zstd -d`` can decompress these files as usual. Each entry
holds a frame's compressed size, its uncompressed size and the low 32 bits of its content's XXH64.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from daybook.llm import arrays

# Magic numbers and struct layouts of the format.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

# Reads of adjacent frames are coalesced into requests of up to this many bytes.
READ_BYTES = 8 * 1024**2


class CorruptFile(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends frames to a stream. The file is valid only after :meth:`finish`."""

    def __init__(self, sink: pa.NativeFile, level: int = 1):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and append it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, followed by the seek table."""
        compressed = self._compressor.compress(metadata)
        self._write(
            _SKIPPABLE_HEADER.pack(METADATA_MAGIC, len(compressed)) + compressed, b""
        )
        num_frames = len(self._table) // _ENTRY.size
        seek_table = self._table + _FOOTER.pack(num_frames, CHECKSUM_FLAG, FOOTER_MAGIC)
        self._sink.write(
            _SKIPPABLE_HEADER.pack(SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Provides random access to the frames of a file written by :class:`SeekableWriter`."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - _FOOTER.size
        if table_end < 0:
            raise CorruptFile("the file is too short for a seek table")
        num_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, table_end)
        )
        table_start = table_end - num_frames * _ENTRY.size
        if (magic, flags) != (FOOTER_MAGIC, CHECKSUM_FLAG) or table_start < 0:
            raise CorruptFile("the file does not end with a seek table")
        seek_table = np.frombuffer(
            source.read_at(table_end - table_start, table_start), "<u4"
        )
        frame_sizes, content_sizes, self._checksums = seek_table.reshape(-1, 3).T
        self._offsets = arrays.lengths_to_offsets(frame_sizes)
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFile("the seek table does not add up to the file's size")
        self.content_sizes = content_sizes[:-1].astype(np.int64)

    def note(self) -> bytes:
        """Return the metadata written by :meth:`SeekableWriter.finish`."""
        start = self._offsets[-2] + _SKIPPABLE_HEADER.size
        end = self._offsets[-1]
        return self._decompress(self._source.read_at(end - start, start))

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the validated content of the frames at ``indices``, which must be ascending."""
        for contiguous in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
            starts = self._offsets[contiguous]
            ends = self._offsets[contiguous + 1]
            for batch in arrays.bounded_slices(ends - starts, READ_BYTES):
                base = starts[batch.start]
                buffer = memoryview(
                    self._source.read_at(ends[batch.stop - 1] - base, base)
                )
                for number, start, end in zip(
                    contiguous[batch], starts[batch], ends[batch]
                ):
                    content = self._decompress(buffer[start - base : end - base])
                    expected = self.content_sizes[number], self._checksums[number]
                    if (len(content), _checksum(content)) != expected:
                        raise CorruptFile(
                            f"frame {number} does not match the seek table"
                        )
                    yield content

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"a frame is damaged: {error}") from error
