"""Split text batches into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelfolio.llm.ragged import as_binary, from_binary, offsets_from_sizes

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
FOLD_ASCII = bytes(
    ord(character.lower() if character in string.ascii_letters + string.digits else " ")
    for character in map(chr, range(128))
) + bytes(range(128, 256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `ids` index into `vocabulary` and `offsets` delimit each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. `texts` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    ids = encoded.indices.to_numpy()
    word_mask = non_empty[ids]
    offsets = offsets_from_sizes(word_lists.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~word_mask), offsets)
    id_mapping = offsets_from_sizes(non_empty).astype(np.int32)
    return Words(
        encoded.dictionary.filter(non_empty), id_mapping[ids[word_mask]], offsets
    )


def fold_ascii(texts: pa.Array) -> pa.Array:
    """Apply the `FOLD_ASCII` translation table, preserving character positions."""
    data, offsets = from_binary(texts)
    folded = np.frombuffer(data.tobytes().translate(FOLD_ASCII), np.uint8)
    return as_binary(folded, offsets).view(pa.large_string())


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to Python bytes, several times faster than `to_pylist`."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which avalanches uint64 values without collisions."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * _MIX_FIRST
    hashes = (hashes ^ hashes >> np.uint64(27)) * _MIX_SECOND
    return hashes ^ hashes >> np.uint64(31)
