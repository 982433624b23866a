"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot with one bit per language, so the AND of three slots is the set of all
languages that contain an n-gram. The predicted language is the one that matches the most n-grams
in the text, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.llm.batches import with_computed_columns, map_slices, whole_text
from reelfolio.llm.ragged import segment_sums
from reelfolio.llm.words import GOLDEN_RATIO_64, mix_hashes, split_words
from reelfolio.operators.joins import lookup_join
from reelfolio.operators.ranking import with_row_number
from reelfolio.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_release,
)

UNDETERMINED = "und"
# Each plane holds the filters for eight languages and takes 1 MB by default.
PLANES_PER_PASS = 64

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 3
_LOW_32_BITS_MASK = 0xFFFFFFFF


def _ngram_hashes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every n-gram in the vocabulary.

    N-grams are extracted from lowercased runs of letters, padded with a boundary marker on each side.
    """
    words = pc.utf8_lower(vocabulary)
    joined = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
    characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), 1).astype(np.uint64)
    char_to_word = np.cumsum(characters == " ") - 1
    hashes = [code_points[is_letter]]
    word_indices = [char_to_word[is_letter]]
    rolling_hashes = code_points
    is_valid = is_letter[:-1] | is_letter[1:]
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * GOLDEN_RATIO_64 + code_points[length - 1 :]
        )
        hashes.append(rolling_hashes[is_valid])
        word_indices.append(char_to_word[: len(rolling_hashes)][is_valid])
        is_valid = is_valid[:-1] & is_letter[length - 1 : -1]
    return mix_hashes(np.concatenate(hashes)).view(np.int64), np.concatenate(
        word_indices
    )


def _count_ngrams(
    texts: pa.Array, languages: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    labels, ngrams, counts = [], [], []
    for language in languages.unique():
        words = split_words(texts.filter(pc.equal(languages, language)))
        hashes, word_indices = _ngram_hashes(words.vocabulary)
        encoded = pa.array(hashes).dictionary_encode()
        labels.append(pa.repeat(language, len(encoded.dictionary)))
        ngrams.append(encoded.dictionary.to_numpy())
        counts.append(
            np.bincount(
                encoded.indices.to_numpy(), np.bincount(words.ids)[word_indices]
            )
        )
    return (
        pa.concat_arrays(labels),
        np.concatenate(ngrams),
        np.concatenate(counts).astype(np.int64),
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, in descending order of training data size.

    Bit `i % 8` of `planes[i // 8, slot]` belongs to language `i`. `chance` holds the false positive
    rate of each filter.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    chance: np.ndarray

    def lookup(self, hashes: np.ndarray, plane: int) -> np.ndarray:
        """Return a bitmask per n-gram showing which of the plane's eight languages contain it."""
        base = hashes & _LOW_32_BITS_MASK
        stride = hashes >> 32 & _LOW_32_BITS_MASK | 1
        slots = (
            (base + probe * stride) & self.planes.shape[1] - 1
            for probe in range(_NUM_PROBES)
        )
        return np.bitwise_and.reduce([self.planes[plane][slot] for slot in slots])

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and hit rate per language, corrected for false positives."""
        words = split_words(texts)
        hashes, word_indices = _ngram_hashes(words.vocabulary)

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(indices, minlength=len(words.vocabulary))
            return segment_sums(counts_per_word[words.ids], words.offsets)

        totals = count_per_text(word_indices)
        hits = np.zeros((len(texts), len(self.languages)))
        for plane in range(len(self.planes)):
            masks = self.lookup(hashes, plane)
            for bit in range(min(8, len(self.languages) - 8 * plane)):
                hits[:, 8 * plane + bit] = count_per_text(
                    word_indices[masks & 1 << bit > 0]
                )
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        return totals, np.clip(
            (hit_rates - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for any number of languages, stored as two materialized DataFrames.

    `languages` maps each `lang` to its `number`, starting at 0 for the language with the most
    training data. `masks` holds the non-zero bytes of the planes.
    """

    languages: DataFrame
    masks: DataFrame
    slot_bits: int

    def banks(self, max_planes: int = PLANES_PER_PASS) -> Iterator[LanguageFilters]:
        """Yield the filters in language order, loading at most `max_planes` planes at a time."""
        for start in range(0, -(-self.languages.count() // 8), max_planes):
            yield self._load(start, start + max_planes)

    def _load(self, start: int, end: int) -> LanguageFilters:
        languages_df = self.languages.filter(
            F.col("number").between(8 * start, 8 * end - 1)
        )
        labels = languages_df.toArrow().sort_by("number")["lang"].to_pylist()
        masks = self.masks.filter(F.col("plane").between(start, end - 1)).toArrow()
        plane, slot, mask = (
            masks[name].to_numpy() for name in ("plane", "slot", "mask")
        )
        planes = np.zeros((-(-len(labels) // 8), 1 << self.slot_bits), np.uint8)
        planes[plane - start, slot] = mask
        fill_ratios = np.array(
            [(planes[i // 8] >> i % 8 & 1).mean() for i in range(len(labels))]
        )
        return LanguageFilters(tuple(labels), planes, fill_ratios**_NUM_PROBES)


def _rank_languages(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked_df = with_row_number(totals_df, [F.desc("total"), "lang"])
    return ranked_df.select(
        "lang", "total", (F.col("place") - 1).cast("int").alias("number")
    )


def _slot_masks(ngrams_df: DataFrame, slot_bits: int) -> DataFrame:
    """Compute the non-zero bytes of the planes from pairs of `ngram` and language `number`."""
    base = F.col("ngram").bitwiseAND(_LOW_32_BITS_MASK)
    stride = F.shiftrightunsigned("ngram", 32).bitwiseOR(1)
    slots = F.array(
        *((base + probe * stride) % (1 << slot_bits) for probe in range(_NUM_PROBES))
    )
    probes_df = ngrams_df.select(
        F.shiftright("number", 3).alias("plane"),
        F.explode(slots).alias("slot"),
        F.expr("shiftleft(1, number % 8)").alias("bit"),
    )
    return probes_df.groupBy("plane", "slot").agg(F.bit_or("bit").alias("mask"))


def fit_language_filters(
    docs: DataFrame,
    label_col: str = "lang",
    min_rate: float = 5e-6,
    min_ratio: float = 0.25,
    slot_bits: int = 20,
) -> LanguageModel:
    """Build the filters from the n-gram counts of all documents with a non-null `label_col`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_rate` and at least `min_ratio` times that in any other language. Relative thresholds
    exclude quotations and label noise at any corpus size, and cap each filter at `1 / min_rate`
    entries in its `2 ** slot_bits` slots. Duplicate rows are counted each time. Labels whose texts
    contain no letters are skipped.
    """
    labeled_df = docs.filter(F.isnotnull(label_col))
    schema = "lang string, ngram long, n long"
    partial_counts_df = map_slices(
        labeled_df, _count_ngrams, schema, whole_text(), whole_text(label_col)
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    languages_df = materialize_with_cleanup(lambda: _rank_languages(counts_df))
    rate = F.col("n") / F.col("total")
    frequent_df = lookup_join(counts_df, languages_df, "lang").filter(rate >= min_rate)
    max_rate_df = frequent_df.withColumn(
        "highest", F.max(rate).over(Window.partitionBy("ngram"))
    )
    ngrams_df = max_rate_df.filter(rate >= min_ratio * F.col("highest"))
    return LanguageModel(
        languages_df,
        materialize_and_release(counts_df, _slot_masks(ngrams_df, slot_bits)),
        slot_bits,
    )


def _update_predictions(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Update `lang_pred` and `score` where they are null or a language in `filters` scores higher."""
    labels = pa.array(filters.languages)

    def predict(
        texts: pa.Array, prev_langs: pa.Array, prev_scores: pa.Array
    ) -> tuple[pa.Array, ...]:
        ngram_counts, hit_rates = filters.coverage(texts)
        best_langs = labels.take(hit_rates.argmax(axis=1))
        best_scores = hit_rates.max(axis=1)
        is_better = (ngram_counts > 0) & (
            best_scores > prev_scores.fill_null(-1).to_numpy()
        )
        return pc.if_else(is_better, best_langs, prev_langs), pc.if_else(
            is_better, best_scores, prev_scores
        )

    prev_cols = F.col("lang_pred"), F.col("score")
    return with_computed_columns(
        docs, predict, "lang_pred string, score double", whole_text(), *prev_cols
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, planes_per_pass: int = PLANES_PER_PASS
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams found in that language.

    Ties resolve to the language with the most training data. Texts in an unknown script also get
    that language, with a score of 0. Texts that are null or contain no letters get `und` with a
    score of 0, as do all texts if the model has no languages.

    No shuffle is required. Each task holds `planes_per_pass` planes of eight languages each; larger
    models take additional passes and produce the same result.
    """
    null_cols = {
        "lang_pred": F.lit(None).cast("string"),
        "score": F.lit(None).cast("double"),
    }
    checkpoint_df = predictions_df = docs.withColumns(null_cols)
    for pass_index, filters in enumerate(model.banks(planes_per_pass)):
        if pass_index:
            checkpoint_df = materialize_and_release(checkpoint_df, predictions_df)
        predictions_df = _update_predictions(checkpoint_df, filters)
    lang_pred = F.coalesce("lang_pred", F.lit(UNDETERMINED))
    return predictions_df.withColumns(
        {"lang_pred": lang_pred, "score": F.zeroifnull("score")}
    )
