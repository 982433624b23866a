"""Tests for BPE encoding against tiktoken and for round-trip decoding."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelfolio.llm import bpe
from reelfolio.llm.corpus import BYTE_VOCABULARY
from reelfolio.llm.ragged import as_lists
from tests.llm.brute_force import read_ranks, build_tiktoken_encoder
from tests.llm.support import (
    collect_and_check_columns,
    create_edge_case_documents,
    get_tokenizer_path,
)
from tests.support import create_df, collect_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(BYTE_VOCABULARY))


def assert_same_token_ids(ranks, texts):
    vocabulary = bpe.Vocabulary.from_ranks(ranks)
    ids, offsets = bpe.encode_texts(vocabulary, pa.array(texts))
    assert as_lists(ids, offsets).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )
    assert bpe.decode_ids(vocabulary, ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_matches_tiktoken_on_random_and_repetitive_text(ranks):
    rng = random.Random(0)
    fragments = [*"aeinst  \n\t'.-=_019é中ก\x1c\x85\u00a0\U0001f3ac"]
    fragments += ["'ll", "<|endoftext|>", "the", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        fragment * count
        for fragment in [*fragments, "ab", "ha"]
        for count in (2, 3, 7, 33, 1001)
    ]
    assert_same_token_ids(ranks, texts)


@pytest.mark.parametrize("seed", range(8))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = {
        "".join(rng.choices("aab", k=rng.randint(2, 6))).encode() for _ in range(40)
    }
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(tokens), len(tokens)
    )
    texts = ["".join(rng.choices("aaaaabbb ", k=rng.randrange(80))) for _ in range(400)]
    assert_same_token_ids(
        {token: rank for rank, token in enumerate(ranked_tokens)}, texts
    )


@pytest.mark.parametrize("raw", [False, True])
def test_round_trip_handles_edge_cases_and_empty_input(spark, ranks, raw):
    vocabulary = bpe.Vocabulary.from_ranks(ranks)
    encode = build_tiktoken_encoder(ranks)
    docs = create_edge_case_documents(spark, "Token_IDs", "decoded")
    rows = collect_and_check_columns(
        bpe.bpe_decode(bpe.bpe_encode(docs, vocabulary, raw), vocabulary)
    )
    assert len(rows) == docs.count()
    for row in rows:
        ids = (
            np.frombuffer(row["token_ids"], "<u4").tolist() if raw else row["token_ids"]
        )
        assert ids == encode(row["text"] or "") and row["n_tokens"] == len(ids)
        assert row["decoded"].decode() == (row["text"] or "")
    assert (
        collect_rows(
            bpe.bpe_decode(bpe.bpe_encode(docs.limit(0), vocabulary, raw), vocabulary)
        )
        == []
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, ranks):
    def decode(ids):
        df = create_df(spark, [(ids,)], "token_ids array<long>")
        return collect_rows(
            bpe.bpe_decode(df, bpe.Vocabulary.from_ranks(ranks)).select("decoded")
        )

    assert decode(None) == [(b"",)]
    with pytest.raises(Exception, match="2 ids are not in the vocabulary"):
        decode([5, -1, 10**12])
