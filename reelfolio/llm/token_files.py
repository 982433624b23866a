"""Store a corpus as bit-packed token files, in document order, for random access during training.

A dataset is a directory of shards (see `bit_packing`) plus `manifest.parquet`, which lists each
shard's `file`, `n_documents`, `n_tokens` and `start`, its global token offset. Every task attempt
writes unique file names and only files in the manifest belong to the dataset, so failed or retried
tasks cannot corrupt it. Shards are accessed through PyArrow filesystems.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.llm.batches import (
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
    reusing_memory,
    slice_batches,
    whole_text,
)
from reelfolio.llm.bit_packing import Shard, ShardWriter, required_bits
from reelfolio.llm.ragged import as_binary, as_lists, from_lists, run_starts
from reelfolio.llm.tokenizing import TextEncoder
from reelfolio.operators.joins import shuffle_partitions
from reelfolio.operators.ranking import with_running_count
from reelfolio.sources import files
from reelfolio.sources.scratch import materialize, scratch_scope

MANIFEST = "manifest.parquet"
SHARD_TOKENS = 1 << 27

_TEXT_BYTES_PER_SLICE = 8 << 20
_TOKENS_PER_READ = 1 << 20

EncodeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3a:", "s3:", files.qualify_path(spark, path))


def _write_dataset(
    docs: DataFrame,
    content: Column,
    encode: EncodeFunction,
    path: str,
    vocabulary_size: int,
    eos_id: int | None,
    shard_tokens: int,
) -> DataFrame:
    spark = docs.sparkSession
    if files.exists(spark, files.join_path(path, MANIFEST)):
        raise FileExistsError(f"{path} already holds a token dataset")
    limit_arrow_batch_size(spark)
    uri = _arrow_uri(spark, path)
    bit_width = required_bits(max(vocabulary_size, (eos_id or 0) + 1))
    schema = "file string, n_documents long, n_tokens long"
    batch_schema = arrow_schema(schema)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        slices = slice_batches(batches, _TEXT_BYTES_PER_SLICE)
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_slice in enumerate(slices):
            file_name = f"shard-{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.bin"
            fs.create_dir(root)
            with reusing_memory(), fs.open_output_stream(
                f"{root}/{file_name}"
            ) as stream:
                writer = ShardWriter(stream, bit_width)
                for batch in chain([first_slice], slices):
                    ids, offsets = encode(batch["content"])
                    if eos_id is not None:
                        ids = np.insert(ids, offsets[1:], eos_id)
                        offsets = offsets + np.arange(len(offsets))
                    writer.add(batch["doc_id"], ids, offsets)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield to_record_batch(
                [[file_name], [writer.n_documents], [writer.n_tokens]], batch_schema
            )

    inputs = docs.select(content.alias("content"), F.col("doc_id").cast("long"))
    # The source partition id only breaks ties between identical rows, so they can span ranges.
    tiebreakers = {"lot": F.xxhash64("content"), "origin": F.spark_partition_id()}
    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    partitioned = inputs.withColumns(tiebreakers).repartitionByRange(*sort_keys)
    with scratch_scope():
        shards = materialize(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_shards, schema
            )
        )
        with_offsets = with_running_count(shards, ["file"], F.col("n_tokens"), "end")
        manifest = with_offsets.withColumn(
            "start", F.col("end") - F.col("n_tokens")
        ).drop("end")
        manifest.write.parquet(files.join_path(path, MANIFEST))
    return spark.read.parquet(files.join_path(path, MANIFEST))


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize all texts into a new dataset at `path` and return its manifest.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by text hash; duplicate
    rows are kept. If given, `eos_id` is appended to each document and is the only token of a null
    or empty text. Other columns are ignored, and empty input produces no shards. Texts are sorted
    before encoding because they are smaller than their token ids, and each is encoded once. A shard
    is closed once it reaches `shard_tokens`; documents are never split across shards.
    """
    vocabulary_size = encoder.vocabulary_size
    return _write_dataset(
        docs, whole_text(), encoder, path, vocabulary_size, eos_id, shard_tokens
    )


def pack_token_ids(
    tokenized_docs: DataFrame,
    path: str,
    vocabulary_size: int,
    eos_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write a dataset like `write_token_files`, from rows that already have a `token_ids` array.

    Null arrays are treated as empty and null elements are dropped. An id that exceeds the bit
    width fails the job.
    """
    ids = F.array_compact(F.col("token_ids").cast("array<int>"))
    return _write_dataset(
        tokenized_docs, ids, from_lists, path, vocabulary_size, eos_id, shard_tokens
    )


def read_token_files(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's global token offset. With `raw`, `token_ids` is a binary value of
    little-endian unsigned 32-bit integers, which Spark handles faster than an array.
    """
    uri = _arrow_uri(spark, path)
    to_arrow = as_binary if raw else as_lists
    ids_type = "binary" if raw else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    batch_schema = arrow_schema(schema)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                shard = Shard(file)
                is_chunk_start = run_starts(shard.offsets[:-1] // _TOKENS_PER_READ)
                boundaries = [*np.flatnonzero(is_chunk_start), len(shard.doc_ids)]
                for start, end in zip(boundaries, boundaries[1:]):
                    offsets = shard.offsets[start : end + 1]
                    ids = to_arrow(
                        shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    spans = entry["start"] + offsets[:-1], np.diff(offsets)
                    yield to_record_batch(
                        [shard.doc_ids[start:end], *spans, ids], batch_schema
                    )

    manifest = spark.read.parquet(files.join_path(path, MANIFEST))
    return manifest.repartitionByRange(shuffle_partitions(spark), "file").mapInArrow(
        read_shards, schema
    )
