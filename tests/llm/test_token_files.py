"""Round-trip tests for token IDs stored in bit-packed shards and datasets."""

import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelfolio.llm import bit_packing, token_files
from reelfolio.llm.corpus import WORD_TOKENIZER
from reelfolio.llm.ragged import as_lists
from reelfolio.llm.tokenizing import TextEncoder
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows, settings


@pytest.mark.parametrize("bits", range(1, 32))
def test_packs_ids_at_exact_bit_width(bits):
    assert (
        bit_packing.required_bits(1 << bits)
        == bit_packing.required_bits((1 << bits - 1) + 1)
        == bits
    )
    for count in (0, 1, 8, 101):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        expected_int = sum(
            int(value) << position * bits for position, value in enumerate(ids)
        )
        packed = bit_packing.pack(ids, bits)
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert bit_packing.unpack(packed, bits, count).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="do not fit"):
        bit_packing.pack(np.array([1 << bits]), bits)


def test_shard_range_reads_access_only_required_blocks():
    file, ids = io.BytesIO(), np.arange(100)
    writer = bit_packing.ShardWriter(file, bits=7, block_tokens=16)
    writer.add(pa.array([5, None]), ids[:30], np.array([0, 0, 30]))
    writer.add(pa.array([-9]), ids[30:], np.array([0, 70]))
    writer.finish()
    shard = bit_packing.Shard(file)
    assert shard.doc_ids.to_pylist() == [5, None, -9]
    assert [len(shard.document(index)) for index in range(3)] == [0, 30, 70]
    for start in range(101):
        for end in range(start, 101):
            assert shard.tokens(start, end).tolist() == list(range(start, end))
    shard.tokens(33, 40)
    assert file.tell() == 3 * 14
    with pytest.raises(IndexError):
        shard.tokens(0, 101)
    with pytest.raises(ValueError, match="incomplete"):
        bit_packing.Shard(io.BytesIO(file.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_dataset_matches_reference_tokenizer_in_document_order(
    spark, tmp_path, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's\x1f ΟΔΟΣ \u0301a<|endoftext|>b",
        generate_text(0, 100_000),
    ]
    rows = list(
        enumerate(texts + [generate_text(n, n % 40) for n in range(150)], start=-3)
    )
    rows += [(500, "twice")] * 2 + [(None, "last")]
    output_dir = str(tmp_path / "token set é")
    docs = add_conflicting_columns(create_documents_df(spark, rows[::-1]), "start")
    encoder = TextEncoder(spark, get_tokenizer_path(name), by_word)
    with settings(spark, MANY_PARTITIONS_CONF):
        manifest = token_files.write_token_files(
            docs, output_dir, encoder, 1, shard_tokens=500
        )
    assert manifest.count() > 8
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, ids_per_doc)
    ]
    (tmp_path / "token set é" / "shard-0-of-a-lost-task.bin").write_text(
        "made up for the test"
    )
    assert (
        collect_rows(token_files.read_token_files(spark, output_dir).orderBy("start"))
        == expected
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, output_dir, encoder)


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [
        *"aeiTHSÉéßÿ×İ中  \n.,!?$*\"')(-_19\u0301\u00a0",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    encoder = TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER), by_word=True)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert as_lists(*encoder(pa.array(texts))).to_pylist() == expected


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_packs_pretokenized_and_empty_input(spark, tmp_path):
    tokens_df = create_df(
        spark, [(2, [4, None, 0]), (1, None)], "doc_id long, token_ids array<long>"
    )
    for name, df in (("some", tokens_df), ("none", tokens_df.limit(0))):
        token_files.pack_token_ids(df, str(tmp_path / name), vocabulary_size=5)
    stored_rows = collect_rows(
        token_files.read_token_files(spark, str(tmp_path / "some"), raw=True)
    )
    assert stored_rows == [(1, 0, 0, b""), (2, 0, 2, bytes([4, 0, 0, 0, 0, 0, 0, 0]))]
    assert (
        collect_rows(token_files.read_token_files(spark, str(tmp_path / "none"))) == []
    )
