"""Encode batches of text using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import re
import string
from array import array
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from reelfolio.llm.ragged import gather_lists, from_binary, from_lists
from reelfolio.llm.words import split_words

# Size limit of each Python worker's cache of token ids by word. Entries are never evicted.
_CACHE_BYTES = 24 << 20
_ENCODED_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_PROBE_TEXT = " One  two,\tthree's\n4 x \r\n"

# A plain word is a run of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?#$%&*")'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def _encode_plain_word(
    model: Model, translation: dict[int, str], match: re.Match
) -> list[int]:
    """Encode a plain word by calling the tokenizer's model directly.

    Valid only if preprocessing just maps characters and splits off the trailing punctuation.
    """
    letters, punctuation = match.groups()
    tokens = model.tokenize(letters.translate(translation))
    if punctuation:
        tokens += model.tokenize(punctuation.translate(translation))
    return [token.id for token in tokens]


def _infer_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer how normalisation and pre-tokenization map each character of a plain word.

    Return None unless `_encode_plain_word` then matches the full tokenizer on every pair of
    letters and every pair of punctuation marks.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return None
    if not all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens):
        return None
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation = {
        ord(character): "".join(
            piece for piece, _ in pre_tokenize(normalise(character))
        )
        for character in _LETTERS + _PUNCTUATION
    }
    words = [a + b for a, b in product(_LETTERS, repeat=2)]
    words += [_LETTERS + a + b for a, b in product(["", *_PUNCTUATION], repeat=2)]
    actual = (
        _encode_plain_word(tokenizer.model, translation, _PLAIN_WORD.fullmatch(word))
        for word in words
    )
    expected = tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    return translation if list(chain.from_iterable(actual)) == expected else None


class TextEncoder:
    """A broadcast tokenizer for Spark tasks. It never adds special tokens, pads or truncates.

    A tokenizer that discards whitespace encodes each word independently of its context. For such
    tokenizers, `by_word` encodes each distinct word only once, which is several times faster. Plain
    words take a fast path directly to the model if a probe confirms that it yields the same ids.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False) -> None:
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        word_encoding = tokenizer.encode(
            _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
        )
        if by_word and text_encoding.ids != word_encoding.ids:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._by_word = by_word
        self._spelling = _infer_translation_table(tokenizer) if by_word else None
        # Each worker deserialises a broadcast once, so its word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flat token ids and per-text offsets."""
        if not self._by_word:
            encode = self._shared.value[0].encode
            id_lists = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            return from_lists(pa.array(id_lists, pa.list_(pa.int32())))
        words = split_words(texts)
        encoded, row_indices = self._recall(words.vocabulary.cast(pa.binary()))
        data, offsets = from_binary(encoded)
        return gather_lists(
            data.view(np.int32), offsets // 4, row_indices[words.ids], words.offsets
        )

    def _recall(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up distinct words in the cache and encode any misses.

        Return a binary array of packed 32-bit token ids and each word's index into that array.
        """
        cache = self._shared.value[1]
        cache_table = pa.Table.from_batches(cache, _ENCODED_SCHEMA)
        word_indices = pc.index_in(cache_table["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.record_batch(
            [new_words, self._encode(new_words)], _ENCODED_SCHEMA
        )
        if len(new_entries) and cache_table.nbytes < _CACHE_BYTES:
            cache.append(new_entries)
        row_indices = np.empty(len(words), np.int32)
        row_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        cached_ids = cache_table["ids"].filter(word_indices.is_valid())
        return pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]]), row_indices

    def _encode(self, strings: pa.Array) -> list[bytes]:
        words = strings.cast(pa.string()).to_numpy(zero_copy_only=False)
        tokenizer = self._shared.value[0]
        encoded = [b""] * len(words)
        fallback_indices = []
        model = tokenizer.model
        translation = self._spelling
        for index, word in enumerate(words):
            if translation and (match := _PLAIN_WORD.fullmatch(word)):
                encoded[index] = array(
                    "i", _encode_plain_word(model, translation, match)
                ).tobytes()
            else:
                fallback_indices.append(index)
        for batch_start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch_indices = fallback_indices[
                batch_start : batch_start + _WORDS_PER_CALL
            ]
            batch = [words[index] for index in batch_indices]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = array("i", encoding.ids).tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            for index, start, end in zip(batch_indices, byte_offsets, byte_offsets[1:]):
                encoded[index] = data[start:end]
        return encoded
