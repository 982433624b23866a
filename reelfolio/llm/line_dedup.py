"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Texts are split into units, the units are normalized and hashed, and only the first occurrence of
each digest in the corpus is kept. Line-level matching misses passages pasted into the middle of a
line, so clauses are also treated as units, and long runs of duplicate clauses are removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.llm import ragged
from reelfolio.llm.batches import with_computed_columns, map_slices, whole_text
from reelfolio.llm.words import GOLDEN_RATIO_64, hash_strings, mix_hashes, split_words
from reelfolio.operators.joins import adaptive_join, unique_column_name

MIN_LETTERS = 20
MIN_PASSAGE_LETTERS = 80

_LINE_BREAKS = {"line": 1, "paragraph": 2}
_CLAUSE_ENDS = b".,;:!?"
# Clauses with fewer alphanumeric characters than this are merged into the next clause.
_MIN_CLAUSE_LETTERS = 12
# Longer clauses use content-defined chunking: split after about one word in five, chosen by hash.
_MAX_CLAUSE_WORDS = 20
_WORDS_PER_CUT = 5


@dataclass(frozen=True)
class _Units:
    """Half-open word ranges `[first, end)`; `whole` flags entire lines or paragraphs."""

    first: np.ndarray
    end: np.ndarray
    whole: np.ndarray


class _TextLayout:
    """Word, line and unit boundaries for a batch of texts. Positions are byte offsets."""

    def __init__(self, texts: pa.Array, unit: str, with_clauses: bool) -> None:
        self.unit_breaks = _LINE_BREAKS[unit]
        self.data, self.offsets = ragged.from_binary(texts)
        self.words = split_words(texts)
        self.text_of = ragged.parent_indices(self.words.offsets)
        is_whitespace = (self.data == 32) | (self.data >= 9) & (self.data <= 13)
        follows_whitespace = np.concatenate([[True], is_whitespace])
        follows_whitespace[self.offsets] = True
        self.starts = np.flatnonzero(follows_whitespace[:-1] & ~is_whitespace)
        self.ends = (
            self.starts
            + pc.binary_length(self.words.vocabulary).to_numpy()[self.words.ids]
        )
        self.line_feeds = np.flatnonzero(self.data == 10)
        lowercased = pc.utf8_lower(pc.utf8_normalize(self.words.vocabulary, "NFKD"))
        normalized = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")
        self.hashes = hash_strings(normalized)[self.words.ids]
        self.letters = ragged.offsets_from_sizes(
            pc.utf8_length(normalized).to_numpy()[self.words.ids]
        )
        self.opens_text = ragged.run_starts(self.text_of)
        next_words = np.searchsorted(self.starts, self.line_feeds)
        break_counts = np.bincount(next_words, minlength=len(self.starts) + 1)[:-1]
        self.units = self._cut(
            self.opens_text | (break_counts >= self.unit_breaks), with_clauses
        )

    def _cut(self, is_start: np.ndarray, with_clauses: bool) -> _Units:
        is_start = np.append(is_start, True)
        bounds = line_bounds = np.flatnonzero(is_start)
        if with_clauses:
            is_clause_end = np.isin(self.data[self.ends - 1], list(_CLAUSE_ENDS))
            bounds = np.flatnonzero(is_start | np.append(False, is_clause_end))
            is_long_enough = (
                np.diff(self.letters[bounds], prepend=0) >= _MIN_CLAUSE_LETTERS
            )
            bounds = bounds[is_start[bounds] | is_long_enough]
            sizes = np.diff(bounds)
            in_long_clause = np.repeat(sizes > _MAX_CLAUSE_WORDS, sizes)
            is_boundary = np.append(
                True, in_long_clause & (self.hashes % _WORDS_PER_CUT == 0)
            )
            is_boundary[bounds] = True
            bounds = np.flatnonzero(is_boundary)
        is_partial = ~(is_start[bounds[:-1]] & is_start[bounds[1:]])
        start = np.concatenate([line_bounds[:-1], bounds[:-1][is_partial]])
        end = np.concatenate([line_bounds[1:], bounds[1:][is_partial]])
        has_letters = self.letters[end] > self.letters[start]
        is_whole = np.arange(len(start)) < len(line_bounds) - 1
        return _Units(start[has_letters], end[has_letters], is_whole[has_letters])

    def numbers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's text index and ID. IDs are unique per text and increase with position."""
        text_idx = self.text_of[self.units.first]
        return (
            text_idx,
            2 * (self.units.first - self.words.offsets[text_idx]) + ~self.units.whole,
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the digest of each unit's normalized words as two 64-bit halves."""
        sizes = self.units.end - self.units.first
        word_idx = ragged.concatenate_ranges(self.units.first, sizes)
        positions = self.letters[word_idx] - np.repeat(
            self.letters[self.units.first], sizes
        )
        terms = mix_hashes(
            self.hashes[word_idx] + positions.view(np.uint64) * GOLDEN_RATIO_64
        )
        terms, offsets = terms * (
            np.diff(self.letters)[word_idx] > 0
        ), ragged.offsets_from_sizes(sizes)
        return tuple(
            ragged.segment_sums(half, offsets).view(np.int64)
            for half in (terms, mix_hashes(terms))
        )

    def runs(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word ranges within each text."""
        is_covered = np.zeros(len(self.starts), bool)
        is_covered[ragged.concatenate_ranges(start, end - start)] = True
        bounds = np.flatnonzero(
            np.append(ragged.run_starts(is_covered) | self.opens_text, True)
        )
        is_covered_run = is_covered[bounds[:-1]]
        return bounds[:-1][is_covered_run], bounds[1:][is_covered_run]

    def extent(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte ranges, including enough whitespace to remove them cleanly."""
        text_idx = self.text_of[start]
        line_starts = np.append(0, self.line_feeds + 1)
        byte_start = self.starts[start]
        byte_end = self.ends[end - 1]
        next_start = np.minimum(
            np.append(self.starts, len(self.data))[end], self.offsets[text_idx + 1]
        )
        line_start = line_starts[np.searchsorted(self.line_feeds, byte_start)]
        max_line_idx = np.searchsorted(self.line_feeds, byte_end) + self.unit_breaks
        next_line = line_starts[
            np.minimum(np.searchsorted(self.line_feeds, next_start), max_line_idx)
        ]
        is_line_start = self.opens_text[start] | (line_start > self.ends[start - 1])
        return (
            np.where(
                is_line_start,
                np.maximum(line_start, self.offsets[text_idx]),
                self.ends[start - 1],
            ),
            np.where(
                is_line_start,
                np.where(next_line > byte_end, next_line, next_start),
                byte_end,
            ),
        )


def _remove_word_ranges(
    layout: _TextLayout, word_start: np.ndarray, word_end: np.ndarray
) -> tuple[pa.Array, ...]:
    """Remove word ranges and return the cleaned texts, removed spans and removed character counts."""
    text_idx, (start, end) = layout.text_of[word_start], layout.extent(
        word_start, word_end
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(layout.offsets)))
    remaining = np.delete(layout.data, ragged.concatenate_ranges(start, end - start))
    offsets = layout.offsets - ragged.offsets_from_sizes(end - start)[span_offsets]
    utf8_continuations = np.flatnonzero(layout.data & 0xC0 == 0x80)
    text_start, start, end = (
        pos - np.searchsorted(utf8_continuations, pos)
        for pos in (layout.offsets[text_idx], start, end)
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    cleaned = ragged.as_binary(remaining, offsets).view(pa.large_string())
    return (
        cleaned,
        ragged.as_lists(spans, span_offsets),
        ragged.segment_sums(end - start, span_offsets),
    )


def remove_repeated_lines(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_letters: int = MIN_LETTERS,
    min_passage_letters: int | None = MIN_PASSAGE_LETTERS,
    rank: Column | None = None,
) -> DataFrame:
    """Add `clean_text`, the `removed` spans of the original text, and `n_removed_chars`.

    Units are compared by their words, ignoring case, punctuation, whitespace and Unicode forms.
    A duplicate line or paragraph is removed if it has at least `min_letters` alphanumeric
    characters. A run of duplicate clauses needs `min_passage_letters` (None disables clause
    matching). The boundary clauses of a pasted passage are kept, since they vary with the
    surrounding text. Removing a line also removes its line break and any blank lines between it
    and the next removed line.

    The first occurrence is kept, ordered by numeric `rank`, then `doc_id` (both nulls last), then
    text hash, then position in the text. Rows with the same ID and text are treated as one document
    and get the same result. Null texts become empty strings.

    Only the first occurrence of each digest is joined back to its document, which treats all its
    other units as duplicates. The digest is never a join key, so even a line that appears in a
    third of all texts does not cause join skew.
    """
    join_key = unique_column_name(docs, "document")
    kept_col = unique_column_name(docs, "kept")
    doc_id = F.col("doc_id").cast("long")
    doc_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.zeroifnull(doc_id).alias("doc_id"),
        F.xxhash64(whole_text()).alias("text_hash"),
    )
    sort_key = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    )

    def extract_units(texts: pa.Array, doc_keys: pa.Array, ranks: pa.Array) -> tuple:
        layout = _TextLayout(texts, unit, min_passage_letters is not None)
        text_idx, unit_ids = layout.numbers()
        return (
            *layout.digests(),
            ranks.take(text_idx),
            *doc_keys.take(text_idx).flatten(),
            unit_ids,
        )

    def remove_duplicates(
        texts: pa.Array, kept_unit_ids: pa.Array
    ) -> tuple[pa.Array, ...]:
        layout = _TextLayout(texts, unit, min_passage_letters is not None)
        units, (text_idx, unit_ids) = layout.units, layout.numbers()
        kept_keys, offsets = ragged.from_lists(kept_unit_ids)
        kept_keys = ragged.parent_indices(offsets) << 32 | kept_keys
        is_duplicate = np.isin(
            text_idx << 32 | unit_ids, kept_keys, assume_unique=True, invert=True
        )
        letter_counts = layout.letters[units.end] - layout.letters[units.first]
        should_remove = is_duplicate & units.whole & (letter_counts >= min_letters)
        start = units.first[should_remove]
        end = units.end[should_remove]
        if min_passage_letters is not None:
            run_start, run_end = layout.runs(
                units.first[is_duplicate], units.end[is_duplicate]
            )
            is_long = (
                layout.letters[run_end] - layout.letters[run_start]
                >= min_passage_letters
            )
            start = np.append(start, run_start[is_long])
            end = np.append(end, run_end[is_long])
        return _remove_word_ranges(layout, *layout.runs(start, end))

    fields = "rank double, unnamed boolean, doc_id long, text_hash long, number int"
    schema = f"high long, low long, {fields}"
    units_df = map_slices(docs, extract_units, schema, whole_text(), doc_key, sort_key)
    earliest_df = units_df.groupBy("high", "low").agg(
        F.min(F.struct(*units_df.columns[2:])).alias("at")
    )
    grouped_by_doc = earliest_df.groupBy(
        F.struct("at.unnamed", "at.doc_id", "at.text_hash").alias(join_key)
    )
    kept_units_df = grouped_by_doc.agg(F.collect_list("at.number").alias(kept_col))
    joined_df = adaptive_join(
        docs.withColumn(join_key, doc_key), kept_units_df, join_key, "left"
    )
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"clean_text string, removed {spans_type}, n_removed_chars long"
    return with_computed_columns(
        joined_df, remove_duplicates, schema, whole_text(), F.col(kept_col)
    ).drop(join_key, kept_col)
