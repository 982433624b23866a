"""Detect benchmark contamination with an Aho-Corasick automaton over all benchmark n-grams.

Documents and benchmark items are normalised the same way: A-Z is lower-cased, and text is split
into words on non-alphanumeric ASCII characters. An n-gram is a window of consecutive words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.llm.batches import with_computed_columns, whole_text
from reelfolio.llm.words import FOLD_ASCII, as_bytes
from reelfolio.operators.ranking import with_running_count
from reelfolio.sources.scratch import materialize_and_release

WINDOW_WORDS = 10

# Bytes of benchmark text per automaton. The automaton needs on the order of 100x that in memory.
AUTOMATON_BYTES = 1 << 19

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_HITS_SCHEMA = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad with spaces so that only whole words match, using one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(
    items: Iterable[tuple[str | None, str]], width: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram of `(id, text)` items to its length and item ids."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.encode().translate(FOLD_ASCII).split()
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ids_by_ngram[_join_words(words[start : start + width])].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _merge_and_locate_spans(
    text: str, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word spans and add their character offsets in `text`."""
    merged: list[list[int]] = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    offsets = [word.span() for word in _WORD.finditer(text)]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in merged
    ]


def _scan(docs: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    """Compute `n_words` and merge the automaton's matches into `hits` and `item_ids`."""
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    def scan_text(
        text: bytes, hits: list[dict], item_ids: list[str]
    ) -> tuple[list, list, int]:
        words = text.translate(FOLD_ASCII).split()
        matches = (
            list(automaton_bc.value.iter(_join_words(words)))
            if automaton_bc.value
            else []
        )
        word_spans = [(hit["first_word"], hit["end_word"]) for hit in hits]
        if matches:
            space_offsets = np.cumsum([len(word) + 1 for word in words])
            ends = (
                space_offsets.searchsorted([offset for offset, _ in matches]) + 1
            ).tolist()
            word_spans += [
                (end - length, end) for end, (_, (length, _)) in zip(ends, matches)
            ]
            item_ids = sorted(set(item_ids).union(*{ids for _, (_, ids) in matches}))
        return (
            _merge_and_locate_spans(text.decode(), word_spans) if word_spans else [],
            item_ids,
            len(words),
        )

    def scan_batch(texts: pa.Array, hits: pa.Array, item_ids: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(scan_text, as_bytes(texts), hits.to_pylist(), item_ids.to_pylist())
            )
        )

    schema = f"hits {_HITS_SCHEMA}, item_ids array<string>, n_words long"
    return with_computed_columns(
        docs, scan_batch, schema, whole_text(), F.col("hits"), F.col("item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    width: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the spans of each document that match a benchmark n-gram of `width` words.

    `benchmark` has `item_id` and the text columns `fields`, such as a question and its answer.
    N-grams are extracted per field: a shorter field yields one, and a field that is null or has no
    words yields none. Rows with the same id form one item. An item with a null id still matches
    but is omitted from `item_ids`.

    Adds `hits` (the matched spans, as word and character offsets), `item_ids` (sorted as strings),
    `n_words`, `n_hit` and `contaminated`. A null text has no words, and an empty benchmark
    produces no matches.

    The corpus is scanned once, without a shuffle. The benchmark size is computed first: above
    `automaton_bytes` it is split into chunks, with one scan per chunk and the same result.
    """
    text = F.explode(F.array(*map(whole_text, fields))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    with_offsets = with_running_count(items, ["item_id", "text"], item_bytes, "end")
    chunks = with_offsets.withColumn(
        "part", F.floor((F.col("end") - item_bytes) / automaton_bytes)
    )
    chunk_ids = sorted(
        row.part for row in chunks.select("part").distinct().collect()
    ) or [0]
    empty_results = {
        "hits": F.array().cast(_HITS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    scanned = docs.withColumns(empty_results)
    for chunk_id in chunk_ids:
        chunk = (
            chunks.filter(F.col("part") == chunk_id).select("item_id", "text").collect()
        )
        updated = _scan(scanned, build_automaton(chunk, width))
        scanned = (
            updated
            if chunk_id == chunk_ids[-1]
            else materialize_and_release(scanned, updated)
        )
    n_hit = F.aggregate(
        "hits",
        F.lit(0).cast("long"),
        lambda total, hit: total + hit.end_word - hit.first_word,
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": F.size("hits") > 0})
