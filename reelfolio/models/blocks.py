"""Cached, pre-partitioned ratings for iterative models.

All ratings of a user are stored in one compressed chunk (the `piece` column), and the chunks are
distributed across cached blocks. Each pass sends a block one row per movie that it contains. A task
then processes its block chunk by chunk and returns per-movie results, so neither the ratings nor
the per-user terms are shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.functions.arrays import numeric_array
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize, release

register_pickle_by_value(__name__)

_ROWS_PER_CHUNK = 500_000
# Each block adds one row per movie per pass, so use one block per two cores within these limits.
_MIN_BLOCK_ROWS = 50_000
_LARGEST_BLOCK = 64_000_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RatingChunk:
    """All `rows` for a subset of users. `user` indexes `user_ids`, `movie` the block's movies."""

    rows: pa.Table
    user_ids: np.ndarray
    user: np.ndarray
    movie: np.ndarray


BlockFunction = Callable[[pa.Table, Iterator[RatingChunk]], Batches]


def _block_count(spark: SparkSession, row_count: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism // 2, row_count // _MIN_BLOCK_ROWS
    )
    return max(parallelism, math.ceil(row_count / _LARGEST_BLOCK), 1)


def partition_by_user(rows: DataFrame, row_count: int) -> DataFrame:
    """Partition rows by user to match `RatingBlocks`, so it can skip its own shuffle."""
    num_blocks = _block_count(rows.sparkSession, row_count)
    chunks_per_block = max(math.ceil(row_count / num_blocks / _ROWS_PER_CHUNK), 2)
    return rows.repartition(num_blocks * chunks_per_block, "user_id")


def _serialise_chunk(batches: Batches) -> Batches:
    if buffered := list(batches):
        rows = pa.Table.from_batches(buffered).sort_by("user_id")
        sink = pa.BufferOutputStream()
        movies = rows["movie_id"].combine_chunks().dictionary_encode()
        chunk = rows.drop_columns(["block", "movie_id"]).append_column(
            "movie_id", movies
        )
        feather.write_feather(
            chunk.combine_chunks(), sink, "zstd", chunksize=len(chunk)
        )
        yield pa.record_batch(
            {"block": [rows["block"][0]], "piece": [bytes(sink.getvalue())]}
        )


def _deserialise_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.Table, pa.DictionaryArray]]:
    for batch in batches:
        for payload in batch["piece"].drop_null():
            rows = feather.read_table(
                pa.BufferReader(payload.as_buffer()), use_threads=False
            )
            yield rows, rows["movie_id"].chunk(0)


def _count_movies(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    ids, counts = np.zeros(0, np.int64), np.zeros(0)
    for _, movies in _deserialise_chunks(batches):
        ids, movie_idx = np.unique(
            np.append(ids, movies.dictionary), return_inverse=True
        )
        counts = np.bincount(movie_idx, np.append(counts, np.bincount(movies.indices)))
    block = pa.repeat(key[0], len(ids))
    yield pa.record_batch(
        {"block": block, "movie_id": ids, "rows": counts.astype(np.int64)}
    )


def _open_block(
    batches: Batches, movie_count: int
) -> tuple[pa.Table, Iterator[RatingChunk]]:
    """Read the block's movie rows eagerly and return them with a lazy iterator over its chunks."""
    buffered, remaining = [], movie_count
    while remaining:
        buffered.append(next(batches))
        remaining -= buffered[-1]["piece"].null_count
    table = (
        pa.Table.from_batches(buffered)
        .drop_columns("piece")
        .sort_by("movie_id")[:movie_count]
    )
    ids = table["movie_id"].to_numpy()
    chunk_batches = chain(
        [batch.filter(batch["piece"].is_valid()) for batch in buffered], batches
    )

    def iter_chunks() -> Iterator[RatingChunk]:
        for rows, movies in _deserialise_chunks(chunk_batches):
            user_ids = rows["user_id"].to_numpy()
            is_new_user = np.append(True, user_ids[1:] != user_ids[:-1])
            movie_idx = ids.searchsorted(movies.dictionary)[movies.indices.to_numpy()]
            yield RatingChunk(
                rows, user_ids[is_new_user], is_new_user.cumsum() - 1, movie_idx
            )

    return table, iter_chunks()


def _partition_keys(spark: SparkSession, count: int) -> list[int]:
    """Return keys that hash to distinct partitions out of `count`, so no task gets two."""
    partition = F.pmod(F.hash("id"), F.lit(count))
    min_keys = (
        spark.range(20 * count, numPartitions=1).groupBy(partition).agg(F.min("id"))
    )
    return sorted(key for _, key in min_keys.collect())


def _sum_per_movie(
    terms: Callable[[pa.Table, RatingChunk], list[np.ndarray]],
    names: list[str],
    movies: pa.Table,
    pieces: Iterator[RatingChunk],
) -> Batches:
    sums = np.zeros((len(names), len(movies)))
    for chunk in pieces:
        for total, values in zip(sums, terms(movies, chunk)):
            total += np.bincount(chunk.movie, values, len(movies))
    yield pa.record_batch(
        [movies["movie_id"].combine_chunks(), *sums], ["movie_id", *names]
    )


class RatingBlocks:
    """Context manager that caches about `row_count` rows, unique by `user_id` and `movie_id`.

    A task keeps one chunk and one block's movies in memory. Spark recomputes lost blocks from the
    input rows.
    """

    def __init__(self, rows: DataFrame, row_count: int) -> None:
        self._count = _block_count(rows.sparkSession, row_count)
        keys = _partition_keys(rows.sparkSession, self._count)
        block = F.get(numeric_array(keys, "bigint"), F.spark_partition_id() % len(keys))
        partitioned = partition_by_user(rows, row_count).withColumn("block", block)
        chunks = partitioned.mapInArrow(_serialise_chunk, "block long, piece binary")
        self._pieces = chunks.repartition(self._count, "block")

    def __enter__(self) -> RatingBlocks:
        by_block = self._pieces.persist().groupBy("block")
        block_movies = by_block.applyInArrow(
            _count_movies, "block long, movie_id long, rows long"
        )
        self._held = materialize(block_movies)
        self._movie_counts = dict(self._held.groupBy("block").count().collect())
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pieces.unpersist()
        release(self._held)

    def movies(self) -> DataFrame:
        """Return each `movie_id` with the `blocks` that contain its ratings."""
        blocks = F.collect_list(F.struct("block", "rows")).alias("blocks")
        return self._held.groupBy("movie_id").agg(blocks)

    def apply(self, movies: DataFrame, func: BlockFunction, schema: str) -> DataFrame:
        """Apply `func` to each block's subset of `movies` and its rating chunks.

        `movies` must contain every row of `self.movies()` and may add columns. Each block receives
        its movies sorted by id, with their row count in that block as `rows`.
        """
        movie_counts = self._movie_counts

        def process_block(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            yield from func(*_open_block(iter(batches), movie_counts[key[0].as_py()]))

        movie_rows = movies.select("*", F.inline("blocks")).drop("blocks")
        movie_rows = movie_rows.select("*", F.lit(None).cast("binary").alias("piece"))
        # Both sides are co-partitioned and the union preserves that, so chunks are not shuffled.
        combined = movie_rows.repartition(self._count, "block").unionByName(
            self._pieces, True
        )
        movies_first = combined.sortWithinPartitions("block", F.isnull("movie_id"))
        return movies_first.groupBy("block").applyInArrow(process_block, schema)

    def sum_per_movie(
        self,
        movies: DataFrame,
        terms: Callable[[pa.Table, RatingChunk], list[np.ndarray]],
        names: list[str],
    ) -> DataFrame:
        """Sum the per-row values returned by `terms` for each movie, into the columns `names`."""
        schema = ", ".join(["movie_id long", *(f"{name} double" for name in names)])
        sums = self.apply(movies, partial(_sum_per_movie, terms, names), schema)
        return sums.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in names)
        )
