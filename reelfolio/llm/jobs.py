"""Jobs that run the corpus operators on a directory of tables, with a result per input row.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label), each as `NAME.parquet`.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.llm import bpe, language, pii, quality, toxicity
from reelfolio.llm.batches import whole_text
from reelfolio.llm.corpus import (
    BYTE_VOCABULARY,
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from reelfolio.llm.decontamination import WINDOW_WORDS, find_contamination
from reelfolio.llm.embedding_dedup import COSINE_THRESHOLD, embedding_duplicates
from reelfolio.llm.jaccard_join import (
    SHINGLE_WORDS,
    JACCARD_THRESHOLD,
    near_duplicate_classes,
)
from reelfolio.llm.line_dedup import MIN_LETTERS, remove_repeated_lines
from reelfolio.llm.pii_candidates import BASE_KINDS
from reelfolio.llm.token_files import read_token_files, write_token_files
from reelfolio.llm.tokenizing import TextEncoder
from reelfolio.sources import files
from reelfolio.sources.scratch import output_folder

# About twenty words.
_PASSAGE_CHARACTERS = 120


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    """Check whether `doc_id` hashes to the test fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(test_fold)


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_rows: int = quality.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every document for quality, with a third of the labels held out for testing.

    The only metadata feature is the document's size class: language and source would bias the
    model towards scoring a text by its origin.
    """
    size_class = F.floor(F.log2(F.char_length(whole_text()) + 1)).alias("size_class")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", size_class)
    held_out = _is_held_out(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality_model(
        docs, labels, metadata=["size_class"], max_rows=max_training_rows
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_line_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    unit: Literal["line", "paragraph"] = "line",
    min_letters: int = MIN_LETTERS,
) -> DataFrame:
    """Deduplicate lines and passages across the corpus, keeping the first occurrence.

    `lost_passage` separates documents with duplicated prose from those sharing only boilerplate.
    """
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), unit, min_letters
    )
    lost_passage = F.exists(
        "removed", lambda span: span.end - span.start >= _PASSAGE_CHARACTERS
    )
    return cleaned.select(
        "doc_id",
        F.col("clean_text").alias("text"),
        "removed",
        "n_removed_chars",
        lost_passage.alias("lost_passage"),
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as the bit-packed dataset `tokens`, and summarise each stored document."""
    tokens_dir = files.join_path(output_folder(spark, output_dir), "tokens")
    encoder = TextEncoder(
        spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), tokens_dir, encoder, end_id
    )
    stored = read_token_files(spark, tokens_dir, raw=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, with a quarter of them held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = language.fit_language_filters(docs.filter(~held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Assign every document to its cluster of exact and near-duplicates."""
    clusters = near_duplicate_classes(
        read_table(spark, data_dir, "documents"), width, threshold
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, width: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's contaminated word count and a digest of the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, width=width).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: int = toxicity.SEVERITY_LEVELS,
    max_training_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Grade the toxicity of every document as harmless, mild or severe."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_model(
        docs, labels, levels=levels, max_rows=max_training_rows
    )
    graded = toxicity.grade_toxicity(docs, model)
    return graded.select("doc_id", "expected_severity", "grade", "p_toxic", "toxic")


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def _count_spans(kind: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, without exposing the matched text."""
    docs = read_table(spark, data_dir, "documents")
    return pii.find_personal_data(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *map(_count_spans, BASE_KINDS),
        F.sha2(_format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of both outputs."""
    vocabulary = bpe.Vocabulary.from_file(
        tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return bpe.bpe_encode(docs, vocabulary, raw=True, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Cluster each label's vectors by cosine similarity, and flag one per component as `kept`."""
    clusters = embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")
