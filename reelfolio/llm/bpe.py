"""Vectorised byte-level BPE encoding and decoding.

Instead of encoding word by word, each task stores all distinct words in a batch as linked lists
of bytes, and indexes every adjacent pair by the token it would merge into. Each merge is then
applied to all of its positions at once, in rank order, and only the neighbouring pairs are
reindexed. The token ids match those produced by tiktoken.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.llm import ragged
from reelfolio.llm.batches import with_computed_columns, whole_text
from reelfolio.llm.words import Words

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per merge batch. Larger batches deduplicate more words but use more memory.
MERGE_BATCH_BYTES = 8 << 20

# True for bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_START_BYTE = np.isin(
    range(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"), invert=True
)
_POSITIONS_PER_CHUNK = 1 << 17
_NO_MERGE = np.iinfo(np.int32).max


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes indexed by rank, and sorted rank `pairs` with their `merges`."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 bytes.

        Two tokens can merge if their concatenation is also a token.
        """
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merge_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NO_MERGE)]).T
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens, byte_ranks, pairs.copy(), merge_ranks.astype(np.int32), pattern
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_of(self, pair_keys: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair, or `_NO_MERGE` if it has none."""
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merges[indices], _NO_MERGE
        )


class _MergeState:
    """Words stored as linked lists of tokens, with an inverted index from merge rank to positions.

    A position is a byte offset into the concatenated words. The position after the last byte is
    a sentinel that marks both ends of every word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self._offsets = ragged.from_binary(words)
        size = len(data) + 1
        self._vocabulary = vocabulary
        self._token, self._merge = np.full((2, size), _NO_MERGE, np.int32)
        self._token[:-1] = vocabulary.byte_ranks[data]
        self._before, self._after = (
            np.arange(shift, size + shift, dtype=np.int32) for shift in (-1, 1)
        )
        self._before[self._offsets[:-1]] = self._after[self._offsets - 1] = len(data)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for start in range(0, size, _POSITIONS_PER_CHUNK):
            self._reindex(
                np.arange(
                    start, min(start + _POSITIONS_PER_CHUNK, size), dtype=np.int32
                )
            )

    def _reindex(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Stale entries are left in place."""
        pairs = _pair_key(self._token[positions], self._token[self._after[positions]])
        order = pairs.argsort()
        pairs, positions = pairs[order], positions[order]
        bounds = np.append(np.flatnonzero(ragged.run_starts(pairs)), len(pairs))
        merge_ranks = self._vocabulary.merge_of(pairs[bounds[:-1]])
        self._merge[positions] = merge_ranks.repeat(bounds[1:] - bounds[:-1])
        for rank, (start, end) in zip(merge_ranks.tolist(), pairwise(bounds.tolist())):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != _NO_MERGE:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._ranks, rank)

    def _leading(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Filter sorted `positions` to those a left-to-right pass over each word would merge now.

        Where pairs overlap, every other one is selected. If a merge creates a lower-rank pair,
        that pair takes priority and the remaining merges in that word are deferred.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        positions = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        after_pair = self._after[self._after[positions]]
        merged = np.full(len(positions), rank)
        follows_merge = np.append(False, after_pair[:-1] == positions[1:])
        left = np.where(follows_merge, rank, self._token[self._before[positions]])
        new_pairs = np.stack(
            [_pair_key(left, merged), _pair_key(merged, self._token[after_pair])]
        )
        creates_lower_rank = self._vocabulary.merge_of(new_pairs).min(axis=0) < rank
        prior_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        is_first_in_word = ragged.run_starts(
            self._offsets.searchsorted(positions, "right")
        )
        return positions[
            prior_counts
            == np.maximum.accumulate(np.where(is_first_in_word, prior_counts, 0))
        ]

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting token ids with per-word offsets."""
        sizes = np.diff(self._offsets)
        word_ids = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            candidates = np.sort(np.concatenate(self._index.pop(rank)))
            positions = valid = candidates[
                (self._merge[candidates] == rank) & ragged.run_starts(candidates)
            ]
            if not len(valid):
                continue
            if not ragged.run_starts(word_ids[valid]).all():
                positions = self._leading(rank, valid)
            right_positions = self._after[positions]
            self._token[positions], self._token[right_positions] = rank, _NO_MERGE
            self._merge[right_positions] = _NO_MERGE
            self._after[positions] = self._after[right_positions]
            self._before[self._after[positions]] = positions
            self._reindex(np.concatenate([self._before[positions], valid]))
        remaining = np.flatnonzero(self._token != _NO_MERGE)
        return self._token[remaining], remaining.searchsorted(self._offsets)


def _split_phrases(vocabulary: Vocabulary, texts: pa.Array) -> Words:
    """Split texts before each space followed by a non-space, where `SPLIT_PATTERN` always splits.

    The regex then only needs to run on distinct phrases. Texts are not split for other patterns.
    """
    data, offsets = ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if vocabulary.pattern == SPLIT_PATTERN:
        np.equal(data, ord(" "), out=is_boundary[:-1])
        is_boundary[:-2] &= _IS_NON_SPACE_START_BYTE[data[1:]]
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = ragged.as_binary(data, starts).view(pa.large_string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )


def _pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> Words:
    """Split texts into pre-tokens using the vocabulary's regex pattern."""
    find_all = regex.compile(vocabulary.pattern).findall
    sizes = []
    pretokens = []
    for text in texts.to_numpy(zero_copy_only=False):
        pretokens += (matches := find_all(text))
        sizes.append(len(matches))
    encoded = pa.array(pretokens, pa.string()).cast(pa.binary()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), ragged.offsets_from_sizes(sizes)
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into a flat array of token ids with per-text offsets."""
    phrases = _split_phrases(vocabulary, texts)
    pretokens = _pretokenize(vocabulary, phrases.vocabulary)
    words = pretokens.vocabulary
    # An in-vocabulary word maps directly to its token, even if its merges would not produce it.
    direct_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
    ids, offsets = _MergeState(vocabulary, words.filter(direct_ids < 0)).run()
    size = len(vocabulary.tokens)
    ids = np.concatenate([np.arange(size, dtype=np.int32), ids])
    offsets = np.concatenate([np.arange(size), size + offsets])
    indices = np.where(
        direct_ids < 0, size + np.cumsum(direct_ids < 0, dtype=np.int32) - 1, direct_ids
    )
    phrase_tokens = ragged.gather_lists(
        ids, offsets, indices[pretokens.ids], pretokens.offsets
    )
    return ragged.gather_lists(*phrase_tokens, phrases.ids, phrases.offsets)


def decode_ids(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode each list of token ids to bytes. Raise ValueError for out-of-vocabulary ids."""
    in_range = (ids >= 0) & (ids < len(vocabulary.tokens))
    tokens = vocabulary.tokens.take(pa.array(ids, pa.int32(), mask=~in_range))
    if tokens.null_count:
        raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
    data, starts = ragged.from_binary(tokens)
    return ragged.as_binary(data, starts[offsets])


def bpe_encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    raw: bool = False,
    and_decode: bool = False,
    batch_bytes: int = MERGE_BATCH_BYTES,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns in a single pass without a shuffle.

    Null or empty text yields no tokens, and special tokens are encoded as ordinary text. Ties
    between equal pairs in a word are merged leftmost first. With `raw`, the ids are stored as one
    binary value of little-endian uint32s, which Spark handles faster than an array. `and_decode`
    also adds the output of `bpe_decode`, without sending the ids to a second Python process.
    """

    def encode(texts: pa.Array) -> list:
        ids, offsets = encode_texts(vocabulary, texts)
        to_arrow = ragged.as_binary if raw else ragged.as_lists
        columns = [to_arrow(ids.astype("<i4", copy=False), offsets), np.diff(offsets)]
        return (
            [*columns, decode_ids(vocabulary, ids, offsets)] if and_decode else columns
        )

    schema = f"token_ids {'binary' if raw else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if and_decode else ""
    return with_computed_columns(docs, encode, schema, whole_text(), limit=batch_bytes)


def bpe_decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, in either `bpe_encode` output format, into a binary `decoded` column.

    The output is binary because a truncated sequence may end mid-character. Null decodes to empty
    bytes. An array containing a null or an out-of-vocabulary id is corrupt and fails the job.
    """

    def decode(token_ids: pa.Array) -> tuple[pa.Array]:
        if pa.types.is_list(token_ids.type):
            return (decode_ids(vocabulary, *ragged.from_lists(token_ids)),)
        data, offsets = ragged.from_binary(token_ids)
        return (decode_ids(vocabulary, data.view("<i4"), offsets // 4),)

    return with_computed_columns(
        encoded_df, decode, "decoded binary", F.col("token_ids")
    )
