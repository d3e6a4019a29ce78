"""File format for token ids, transposed into independently compressed bit or byte planes.

    planes     per chunk of `chunk_ids` ids, one zstandard frame per plane, least significant first
    index      uint64: the start offset of each frame, then the end offset of the last frame
    documents  int64: all doc_ids, then each document's token offset, then the total token count
    footer     `FOOTER`

Integers are little-endian. Only the last chunk may be partial, and all-zero planes have no frame.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from vaultwright.llm.ragged import Ragged, lengths_to_bounds

MAGIC = b"IDPLANE1"
# Bits per plane, ids per chunk, document count, chunk count, index offset, and `MAGIC`.
FOOTER = struct.Struct("<IIQQQ8s")
ID_BITS = 32


@dataclass(frozen=True)
class PlaneLayout:
    """Storage settings: bits per plane (1 or 8), ids per chunk and zstandard compression level."""

    plane_bits: int = 8
    chunk_ids: int = 65_536
    level: int = 1

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                f"planes have 1 or 8 bits and chunks at least one id: {self}"
            )


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token ids into one row of bytes per plane."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 1:
        return np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return planes


def from_planes(planes: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct token ids by inverting `to_planes`. Empty planes are treated as all zeros."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane in enumerate(planes):
        if plane:
            values = np.frombuffer(plane, np.uint8)
            values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
            ids |= values.astype("<u4") << plane_index * plane_bits
    return ids


class PlaneWriter:
    """Streams documents to a file, buffering less than one chunk of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._index = [0]
        self._lengths: list[int] = []
        self.doc_ids: list[int] = []
        self.n_ids = 0

    def add(self, doc_ids: np.ndarray, ids: Ragged) -> None:
        """Append a batch of documents."""
        self.doc_ids += doc_ids.tolist()
        self._lengths += ids.lengths.tolist()
        self.n_ids += len(ids.values)
        self._pending = np.concatenate([self._pending, ids.values])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the index, document table and footer."""
        if len(self._pending):
            self._write_chunk()
        for values in (
            self._index,
            self.doc_ids,
            lengths_to_bounds(np.array(self._lengths, np.int64)),
        ):
            self._stream.write(np.array(values, "<i8").tobytes())
        plane_bits = self._layout.plane_bits
        chunk_size = self._layout.chunk_ids
        n_chunks = -(-self.n_ids // chunk_size)
        index_start = self._index[-1]
        footer = FOOTER.pack(
            plane_bits, chunk_size, len(self.doc_ids), n_chunks, index_start, MAGIC
        )
        self._stream.write(footer)

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in to_planes(chunk, self._layout.plane_bits):
            frame = self._compressor.compress(plane.tobytes()) if plane.any() else b""
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Provides random access to token ids, reading only the chunks in the requested range.

    Attributes:
        doc_ids: document ids in file order.
        bounds: token offsets; document `i` spans `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(FOOTER.size, max(file.size() - FOOTER.size, 0))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete file of token planes")
        self._plane_bits, self._chunk_ids, n_docs, n_chunks, index_start, _ = (
            FOOTER.unpack(footer)
        )
        self._planes = ID_BITS // self._plane_bits
        n_offsets = n_chunks * self._planes + 1
        metadata = np.frombuffer(
            file.read_at(8 * (n_offsets + 2 * n_docs + 1), index_start), "<i8"
        )
        self._index, self.doc_ids, self.bounds = np.split(
            metadata, [n_offsets, n_offsets + n_docs]
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from offset `start` to `end` (exclusive)."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = map(self._read_chunk, range(first_chunk, -(-end // self._chunk_ids)))
        return np.concatenate([np.empty(0, "<u4"), *chunks])[
            offset : offset + end - start
        ]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._index[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = Ragged(data, offsets - offsets[0])
        planes = [
            self._decompressor.decompress(frame) if len(frame) else b""
            for frame in frames
        ]
        n_ids = min(self._chunk_ids, self.bounds[-1] - chunk_index * self._chunk_ids)
        return from_planes(planes, self._plane_bits, n_ids)
