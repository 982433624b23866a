"""Build the shingle sets of a corpus, with shingles ordered by document frequency.

Exploding to one row per shingle would produce many times the corpus size. Instead, distinct texts
are hash-partitioned into blocks of bounded size. Each block sends its distinct shingles, as packed
32-bit keys with counts, to their hash buckets and receives a one-byte corpus frequency level for
each. This avoids skew: even a shingle in a third of all texts costs its bucket one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.llm import ragged
from reelfolio.llm.batches import (
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
    slice_batches,
)
from reelfolio.llm.words import (
    GOLDEN_RATIO_64,
    as_bytes,
    hash_strings,
    mix_hashes,
    split_words,
)

BLOCK_BYTES = 6 << 20

# Limit on the digests that a task tracks for map-side deduplication.
_MAX_SEEN_TEXTS = 1 << 18

_REQUEST_SCHEMA = "bucket int, asker int, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker int, bucket int, levels binary"
_SET_SCHEMA = (
    "digest binary, set_id long, size long, shared array<long>, centrality double"
)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and the shingle count of each text.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_size` words yields one zero-padded shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    starts = words.offsets + (shingle_size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ragged.concatenate_ranges(starts[:-1], n_words)] = hash_strings(
        words.vocabulary
    )[words.ids]
    rolling_hashes = padded
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return (
        mix_hashes(rolling_hashes[ragged.concatenate_ranges(starts[:-1], counts)]),
        counts,
    )


def _build_shingle_sets(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, ragged.SparseRows]:
    """Return a block's sorted distinct shingle hashes and its text-by-shingle count matrix."""
    batches = slice_batches(block.select(["text"]).to_batches())
    hashed = zip(*(shingle_hashes(batch["text"], shingle_size) for batch in batches))
    hashes, counts = map(np.concatenate, hashed)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    text_indices = ragged.parent_indices(ragged.offsets_from_sizes(counts))
    return shingles, ragged.SparseRows.counting(
        text_indices, shingle_indices, len(block)
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by digest before the shuffle, on a best-effort basis."""
    seen: set[bytes] = set()
    for batch in batches:
        row_by_digest = {
            digest: row for row, digest in enumerate(as_bytes(batch["digest"]))
        }
        unseen_rows = [
            row for digest, row in row_by_digest.items() if digest not in seen
        ]
        if len(seen) < _MAX_SEEN_TEXTS:
            seen.update(row_by_digest)
        yield batch.take(pa.array(unseen_rows, pa.int32()))


def _binary_to_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Compute each key's level, `ceil(log2(document frequency))`, which is 0 for a single text."""
    keys, offsets = _binary_to_arrays(requests["keys"], np.uint32)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    doc_frequencies = np.bincount(
        key_indices, _binary_to_arrays(requests["counts"], np.uint16)[0]
    )
    levels = np.ceil(np.log2(doc_frequencies)).astype(np.uint8)[key_indices]
    packed_levels = ragged.as_binary(levels, offsets).cast(pa.binary())
    return requests.select(["asker", "bucket"]).append_column("levels", packed_levels)


def ordered_shingle_sets(
    texts: DataFrame, n_blocks: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one shingle set per distinct `digest` in a DataFrame of `(text, digest)` rows.

    `size` is the set's cardinality. `shared` lists the shingles that may also occur in another
    text, rarest first in a consistent global order. It is null if there are too few to reach
    `threshold` with any set. `centrality` is the mean frequency level of the set's prefix (its
    rarest shingles), which is highest for the original among near-duplicates. Key collisions only
    overestimate a shingle's frequency, which adds work but does not affect results.
    """
    limit_arrow_batch_size(texts.sparkSession)
    request_schema = arrow_schema(_REQUEST_SCHEMA)
    set_schema = arrow_schema(_SET_SCHEMA)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles, sets = _build_shingle_sets(block, shingle_size)
        counts = np.minimum(np.bincount(sets.columns), 0xFFFF).astype(np.uint16)
        buckets = (shingles >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        offsets = np.append(np.flatnonzero(ragged.run_starts(buckets)), len(shingles))
        packed = [
            ragged.as_binary(values, offsets)
            for values in (shingles.astype(np.uint32), counts)
        ]
        block_ids = pa.repeat(block["block"][0], len(offsets) - 1)
        return pa.table(
            to_record_batch([buckets[offsets[:-1]], block_ids, *packed], request_schema)
        )

    def build_ordered_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        shingles, sets = _build_shingle_sets(block, shingle_size)
        shingle_levels, _ = _binary_to_arrays(
            responses.sort_by("bucket")["levels"], np.uint8
        )
        levels = shingle_levels[sets.columns]
        sizes = np.diff(sets.offsets)
        n_shared = ragged.segment_sums(levels > 0, sets.offsets, np.int64)
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        is_candidate = n_shared >= min_overlap
        shared_mask = np.repeat(is_candidate, sizes) & (levels > 0)
        offsets = ragged.offsets_from_sizes(n_shared * is_candidate)
        order = np.lexsort([levels[shared_mask], ragged.parent_indices(offsets)])
        hashes = pa.array(shingles[sets.columns[shared_mask][order]].view(np.int64))
        shared = pa.ListArray.from_arrays(offsets, hashes, mask=pa.array(~is_candidate))
        cum_levels = ragged.offsets_from_sizes(levels[shared_mask][order])
        prefix_totals = (
            cum_levels[offsets[1:] - (min_overlap - 1) * is_candidate]
            - cum_levels[offsets[:-1]]
        )
        set_ids = (block["block"][0].as_py() << 32) + np.arange(len(block))
        centrality = prefix_totals / np.maximum(sizes - min_overlap + 1, 1)
        columns = [block["digest"].combine_chunks(), set_ids, sizes, shared, centrality]
        return pa.table(to_record_batch(columns, set_schema))

    deduped = texts.select("text", "digest").mapInArrow(
        _deduplicate_partition, "text string, digest binary"
    )
    with_block_id = deduped.withColumn(
        "block", F.pmod(F.xxhash64("digest"), n_blocks).cast("int")
    )
    by_block = with_block_id.repartition("block").distinct().groupBy("block")
    requests = by_block.applyInArrow(build_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _RESPONSE_SCHEMA
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        build_ordered_sets, _SET_SCHEMA
    )
