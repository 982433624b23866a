"""Shard file format: token ids bit-packed at the minimum width for their vocabulary.

All integers are little-endian, and ids are packed least significant bit first:

    blocks             `block_tokens` ids each (the last may have fewer); byte-aligned
    block offsets      int64 byte offset per block, plus an end offset
    document offsets   int64 token offset per document, plus an end offset
    document ids       int64 per document
    null flags         one byte per document; 1 if the document id is null
    trailer            uint64 block count, document count, block_tokens and bits, then magic bytes
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from reelfolio.llm.ragged import offsets_from_sizes

MAGIC_BYTES = b"TOKPACK1"
BLOCK_TOKENS = 1 << 16

_TRAILER_FORMAT = "<4Q8s"


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below `vocabulary_size`."""
    if not 0 < vocabulary_size <= 1 << 31:
        raise ValueError(f"a vocabulary has 1 to 2**31 ids, not {vocabulary_size}")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using `bits` bits each. Raise ValueError if an id does not fit."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit into {bits} bits"
        )
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from bit-packed data.

    Eight ids occupy `bits` bytes, so every eighth id has the same bit offset in a strided view.
    """
    n_rows = -(-count // 8)
    padded = data + bytes(bits + 8)
    ids = np.empty((n_rows, 8), "<u4")
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_rows, "<u8", padded, offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class ShardWriter:
    """Streaming shard writer that buffers less than one block of token ids between calls."""

    def __init__(
        self, stream: BinaryIO, bits: int, block_tokens: int = BLOCK_TOKENS
    ) -> None:
        if block_tokens <= 0 or block_tokens % 8:
            raise ValueError(
                "a block must hold a multiple of 8 ids, so that it ends on a byte"
            )
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.zeros(0, np.int32)
        self._block_sizes: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.zeros(0, np.int64)]
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given as a flat array of token ids with per-document offsets."""
        # Copy the ids, because a slice would keep the entire batch of texts in memory.
        self._doc_ids.append(doc_ids.take(np.arange(len(doc_ids))))
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_sizes.append(self._stream.write(pack(block, self._bits)))

    def finish(self) -> None:
        """Flush the last block, then write the metadata tables and the trailer."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        for table in (
            offsets_from_sizes(self._block_sizes),
            offsets_from_sizes(lengths),
            doc_ids.fill_null(0),
        ):
            self._stream.write(np.asarray(table, "<i8").tobytes())
        self._stream.write(np.asarray(doc_ids.is_null(), np.uint8).tobytes())
        trailer_fields = (
            len(self._block_sizes),
            self.n_documents,
            self._block_tokens,
            self._bits,
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, MAGIC_BYTES))


class Shard:
    """Random-access reader for a shard in a seekable file. Reads only the required blocks."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_start = max(file.seek(0, 2) - struct.calcsize(_TRAILER_FORMAT), 0)
        trailer = self._fetch(
            trailer_start, trailer_start + struct.calcsize(_TRAILER_FORMAT)
        )
        if len(trailer) < struct.calcsize(_TRAILER_FORMAT) or not trailer.endswith(
            MAGIC_BYTES
        ):
            raise ValueError("the file is no token shard, or it is incomplete")
        n_blocks, n_docs, self._block_tokens, self.bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_entries = n_blocks + 2 * n_docs + 2
        metadata = self._fetch(trailer_start - 8 * n_entries - n_docs, trailer_start)
        self._block_offsets, self.offsets, doc_ids = np.split(
            np.frombuffer(metadata, "<i8", n_entries),
            [n_blocks + 1, n_blocks + n_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(metadata, bool, offset=8 * n_entries)
        )

    def _fetch(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range [start, end), which may span document boundaries."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"{start} to {end} lies outside the shard's {self.offsets[-1]} ids"
            )
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        data = self._fetch(
            self._block_offsets[start_block], self._block_offsets[end_block]
        )
        base_offset = start_block * self._block_tokens
        return unpack(data, self.bits, end - base_offset)[start - base_offset :]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.tokens(self.offsets[index], self.offsets[index + 1])
