"""Data quality checks and incremental merge jobs for the store.

Merge jobs keep their target table in `output_dir`. The first run initialises it from the store,
and every run merges the delivery in `delivery_dir` (default: `data_dir`). Deliveries are identified
by content fingerprint, so rerunning after an interruption is idempotent. Redelivered ratings are
always ignored. Movies redelivered after a different delivery are applied as a rollback.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF, CURRENT_YEAR
from reelfolio.operators import cleaning, merging, moments
from reelfolio.operators.audit import audit_tables
from reelfolio.sources import files
from reelfolio.sources.delivery import Delivery
from reelfolio.sources.keyed_table import KeyedTable
from reelfolio.sources.scratch import materialize, output_folder, scratch_scope
from reelfolio.sources.store import Store


def audit_stored_tables(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count nulls, orphan records, duplicates and invalid values in the store."""
    store = Store(spark, data_dir)
    return audit_tables(
        store.ratings, store.movies, store.user_tags, store.genome, as_of
    )


def _checksum_aggregates(rows: DataFrame) -> list[Column]:
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def _compute_fingerprint(rows: DataFrame, seen: Observation | None = None) -> str:
    """Return a content fingerprint that is independent of location, partitioning and row order.

    To avoid rescanning, pass as `seen` an observation of `_checksum_aggregates` from the write.
    """
    metrics = seen.get if seen else rows.agg(*_checksum_aggregates(rows)).first()
    return f"{metrics['rows']}-{int(metrics['checksum'] or 0) % (1 << 64):016x}"


def _open_target(path: str, key: Sequence[str], initial: DataFrame) -> KeyedTable:
    """Open or create the target table. `initial` is evaluated only if the table is new."""
    target = KeyedTable(initial.sparkSession, path, initial.schema, key)
    target.replace(initial, "start")
    return target


def _merge(
    target: KeyedTable, fingerprint: str, get_changes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert the result of `get_changes` into the target, once per delivery fingerprint."""
    label = f"delivery-{fingerprint}"
    if not target.has(label):
        with scratch_scope():
            target.upsert(get_changes(target.read()), label)
    return target.read()


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming ratings into `current_ratings`, keeping the latest per user and movie."""
    stored_ratings = merging.get_latest_ratings(Store(spark, data_dir).ratings)
    raw = Delivery(spark, delivery_dir or data_dir).read("rating_lines")
    target = _open_target(
        files.join_path(output_folder(spark, output_dir), "current_ratings"),
        merging.RATING_KEY,
        stored_ratings.withColumn("origin", F.lit("stored")),
    )
    cleaned_df = cleaning.clean_ratings(raw.body)
    observation = Observation()
    with scratch_scope():
        # Collect the metrics in the write stage, where Spark counts a retried task only once.
        valid_df = materialize(
            cleaned_df.observe(observation, *_checksum_aggregates(cleaned_df))
        )
        return _merge(
            target,
            _compute_fingerprint(valid_df, observation),
            lambda current: merging.rating_changes(
                current, valid_df, observation.get["rows"]
            ),
        )


def upsert_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a delivery's new and updated movies into `current_movies`."""
    path = files.join_path(output_folder(spark, output_dir), "current_movies")
    stored_movies = Store(spark, data_dir).movies.withColumn("outcome", F.lit("kept"))
    target = _open_target(path, ["movie_id"], stored_movies)
    lines = Delivery(spark, delivery_dir or data_dir).read("movie_lines").body
    with scratch_scope():
        # Deduplication depends on line order, so fingerprint the deduplicated rows.
        incoming_movies = materialize(cleaning.latest_movies(lines))
        label_prefix = f"delivery-{_compute_fingerprint(incoming_movies)}"
        if not target.labels[-1].startswith(label_prefix):
            changes = merging.movie_changes(target.read(), incoming_movies)
            target.upsert(changes, f"{label_prefix}-{len(target.labels)}")
    return target.read()


def refresh_movie_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Incrementally update the time-decayed movie statistics without rereading old ratings.

    The target retains movies missing from the catalogue, so they appear in the result once added.
    Decay weights depend on the current year, so each year has its own target table.
    """
    store = Store(spark, data_dir)
    raw = Delivery(spark, delivery_dir or data_dir).read("rating_lines")
    target = _open_target(
        files.join_path(
            output_folder(spark, output_dir), f"rating_moments_{current_year}"
        ),
        ["movie_id"],
        merging.rating_moments(store.ratings, current_year),
    )
    rating_moments = _merge(
        target,
        _compute_fingerprint(raw.lines.select("line")),
        lambda current: merging.moment_changes(
            current, cleaning.clean_ratings(raw.body), current_year
        ),
    )
    return rating_moments.join(store.movies.select("movie_id"), "movie_id").select(
        "movie_id",
        F.col("n").alias("rating_count"),
        F.col("mean").alias("avg_rating"),
        moments.population_stddev().alias("std_dev"),
        F.col("added").alias("added_count"),
    )
