"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. All stages but the last preserve the input schema. A null or empty text is treated as
non-toxic, unique and uncontaminated, so it passes through unchanged and encodes to zero tokens.
Empty input produces empty output, and extra columns are preserved regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.llm import bpe, pii, toxicity
from reelfolio.llm.batches import whole_text
from reelfolio.llm.corpus import BYTE_VOCABULARY, read_table, tokenizer_path
from reelfolio.llm.decontamination import find_contamination
from reelfolio.llm.jaccard_join import drop_near_duplicates
from reelfolio.sources.scratch import materialize_with_cleanup, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all input columns, so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the corpus labels rates more likely toxic than not."""
    train_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_model(
        train_df, labels_df, levels=toxicity.SEVERITY_LEVELS
    )
    return (
        toxicity.grade_toxicity(_wrap_row(docs), model)
        .filter(~F.col("toxic"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate rows."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one."""
    flagged_df = find_contamination(
        _wrap_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and update `n_chars` for redacted rows."""
    spans_df = pii.find_personal_data(_wrap_row(docs), pii.fit_span_model(docs))
    redacted_row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("redacted_text").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    return pii.redact_spans(spans_df).select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trip` flag for lossless decoding."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(BYTE_VOCABULARY))
    encoded_df = bpe.bpe_encode(_wrap_row(docs), vocabulary, and_decode=True)
    row = F.col("row").dropFields("text")
    for name in ("token_ids", "n_tokens"):
        row = row.withField(name, F.col(name))
    row = row.withField("round_trip", F.col("decoded") == whole_text().cast("binary"))
    return encoded_df.select(row.alias("row")).select("row.*")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the encoded corpus.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage. Earlier intermediate tables are then released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
