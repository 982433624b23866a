"""Tests that streaming results are independent of batching, arrival order and restarts."""

import random
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelfolio import schemas
from reelfolio.operators import joins
from reelfolio.plans import ingest_sql, investment, streams, streams_sql
from reelfolio.sources import keyed_table
from reelfolio.sources.keyed_table import KeyedTable
from reelfolio.sources.store import Store
from reelfolio.streaming import tables
from reelfolio.streaming.arrivals import read_file_stream, replay_table
from reelfolio.streaming.running import Run
from tests import awkward
from tests.support import (
    SCHEMAS,
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    count_rows_scanned,
    count_rows_shuffled,
    list_scratch_tables,
    write_store,
)

# Maps each live table to its streaming source, static inputs and SQL for the expected result.
LIVE_TABLES = {
    tables.ingest_ratings: ("rating_lines", [], ingest_sql.VALID_RATING_LINES),
    tables.latest_ratings: ("ratings", [], streams_sql.LATEST_RATINGS),
    tables.movie_stats: ("ratings", ["movies"], streams_sql.MOVIE_STATS),
    tables.tag_allocation: ("ratings", ["movies", "genome"], streams_sql.TAG_SHARES),
    tables.weekly_genre_ratings: (
        "ratings",
        ["movies"],
        streams_sql.WEEKLY_GENRE_RATINGS,
    ),
    tables.yearly_tag_counts: ("user_tags", [], streams_sql.YEARLY_TAGGINGS),
}


class StreamHarness:
    """Writes input files to a landing directory and streams them into a live table."""

    def __init__(self, spark, live_table, store, base_dir):
        self.source, static_tables, self.statement = LIVE_TABLES[live_table]
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        self.landing.mkdir()
        self._names = count()
        stream_df = read_file_stream(
            spark, str(self.landing), SCHEMAS[self.source], files_per_batch=1
        )
        inputs = [
            stream_df,
            *(getattr(Store(spark, store), name) for name in static_tables),
        ]
        self._live_table = partial(live_table, *inputs)

    def start(self, interval=None, **kwargs):
        return self._live_table(Run(str(self.output), interval, partitions=2), **kwargs)

    def land(self, rows):
        staging_path = self.landing / "_draft"
        pq.write_table(create_arrow_table(rows, SCHEMAS[self.source]), staging_path)
        staging_path.rename(self.landing / f"{next(self._names)}.parquet")

    def shuffled_thirds(self):
        rows = list(awkward.TABLES[self.source])
        random.Random(4).shuffle(rows)
        return [rows[i::3] for i in range(3)]


def interrupt_at_commit(monkeypatch, after_commit):
    """Inject a stream failure immediately before or after the next table commit."""
    original_commit = KeyedTable._commit

    def failing_commit(*args):
        if after_commit:
            original_commit(*args)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(KeyedTable, "_commit", failing_commit)


@pytest.mark.parametrize(
    "live_table", list(LIVE_TABLES)[1:], ids=lambda table: table.__name__
)
def test_stream_recovers_from_failure_before_or_after_commit(
    spark, awkward_store, tmp_path, monkeypatch, live_table
):
    harness = StreamHarness(spark, live_table, awkward_store, tmp_path)
    first_batch, second_batch, third_batch = harness.shuffled_thirds()
    harness.land(first_batch)
    harness.start().finish()
    harness.land(second_batch)
    for after_commit in (False, True):
        with monkeypatch.context() as patch:
            interrupt_at_commit(patch, after_commit)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                harness.start().finish()
    harness.land(third_batch)
    assert_matches_sql(harness.start().finish(), harness.statement, awkward_store)


def test_ratings_batch_is_merged_in_one_shuffle(spark, tmp_path):
    harness = StreamHarness(spark, tables.latest_ratings, None, tmp_path)
    harness.land([(user_id, 1, 3.0, at(2017)) for user_id in range(1000)])
    assert count_rows_shuffled(spark, lambda: harness.start().finish()) < 1100
    harness.land([(0, 1, 1.0, at(2018)), (1, 1, 5.0, at(2016)), (2, 1, 4.0, at(2017))])
    harness.land([(0, 1, 5.0, at(2017)), (0, 2, 2.0, at(2017))])
    assert count_rows_shuffled(spark, lambda: harness.start().finish()) < 100
    current_df = harness.start().finish().filter("user_id < 4").drop("rated_at")
    expected = [
        (0, 1, 1.0, 3),
        (0, 2, 2.0, 1),
        (1, 1, 3.0, 2),
        (2, 1, 4.0, 2),
        (3, 1, 3.0, 1),
    ]
    assert_rows_equal(current_df, expected)


def test_large_batches_are_scanned_once_and_partition_count_scales(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 10_000)
    harness = StreamHarness(spark, tables.latest_ratings, None, tmp_path)
    rng = random.Random(5)
    batch_size, num_updates = 100_000, 10
    rows = [
        (user_id, rng.getrandbits(40), 3.0, at(2017))
        for user_id in range(2 * batch_size - num_updates)
    ]
    harness.land(rows[:batch_size])
    harness.land(rows[-batch_size:])
    input_count = 2 * batch_size
    history_count = batch_size
    result_count = 2 * batch_size + num_updates
    assert (
        count_rows_scanned(spark, lambda: harness.start().finish())
        == input_count + history_count + result_count
    )
    part_files = harness.output.glob("latest_ratings/data/**/part-*")
    assert max(pq.read_metadata(part).num_rows for part in part_files) <= 10_000
    assert harness.start().finish().count() == len(rows)


def test_row_estimate_falls_back_to_count_when_size_is_unknown(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)], 1), "id bigint"
    )
    assert tables._estimate_row_count(df) == 2


def test_latest_ratings_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    harness = StreamHarness(spark, tables.latest_ratings, None, tmp_path)
    first_row = (1, 1, 3.0, at(2017))
    other_row = (3, 1, 1.0, at(2016))
    null_key_row = (None, 1, 2.0, at(2017))
    invalid_rows = [(1, 1, None, at(2019)), (2, 1, 5.0, None)]
    for rows in (
        [],
        [first_row, first_row, null_key_row],
        invalid_rows,
        [first_row, null_key_row],
        [other_row],
    ):
        harness.land(rows)
    current_df = harness.start().finish().select("user_id", "rating", "row_count")
    # Null keys never match, so an existing row with a null key is never replaced.
    assert_rows_equal(
        current_df, [(1, 3.0, 3), (3, 1.0, 1), (None, 2.0, 1), (None, 2.0, 2)]
    )


def test_ingest_appends_only_new_rows(spark, awkward_store, tmp_path):
    harness = StreamHarness(spark, tables.ingest_ratings, awkward_store, tmp_path)
    for lines in harness.shuffled_thirds():
        harness.land(lines)
        harness.start().finish()
    assert_matches_sql(harness.start().finish(), harness.statement, awkward_store)


def test_stream_cannot_resume_with_different_year(spark, empty_store, tmp_path):
    harness = StreamHarness(spark, tables.movie_stats, empty_store, tmp_path)
    harness.start().finish()
    with pytest.raises(ValueError, match="2018"):
        harness.start(current_year=2019)


def test_late_arriving_tag_events_are_deduplicated(spark, empty_store, tmp_path):
    harness = StreamHarness(spark, tables.yearly_tag_counts, empty_store, tmp_path)
    old_event = ("dark", 1, 1, at(2006))
    new_event = ("dark", 1, 1, at(2021))
    for rows in (
        [old_event, old_event],
        [new_event],
        [old_event, ("Dark", 1, 1, at(2006))],
    ):
        harness.land(rows)
    assert_rows_equal(harness.start().finish(), [(2006, 2), (2021, 1)])


def test_running_stream_removes_tag_that_no_longer_qualifies(spark, tmp_path):
    store = write_store(
        tmp_path / "store",
        movies=[(1, "A", 2000, []), (2, "B", 2000, [])],
        genome=[(7, 1, "space", 0.9), (7, 2, "space", 0.9)],
    )
    harness = StreamHarness(spark, tables.tag_allocation, store, tmp_path)
    live_table = harness.start(interval="100 milliseconds")
    try:
        harness.land(
            [
                (user_id, movie_id, 3.0 + movie_id, at(2018))
                for user_id in range(2)
                for movie_id in (1, 2)
            ]
        )
        live_table.query.processAllAvailable()
        assert_rows_equal(live_table.read(), [(7, 9.0, 100.0)])
        harness.land([(user_id, 2, 5.0, at(2018)) for user_id in range(100)])
        live_table.query.processAllAvailable()
        assert collect_rows(live_table.read()) == []
    finally:
        live_table.query.stop()


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, tmp_path):
    ratings = [(i % 5, 1, 4.0, at(2018)) for i in range(30)]
    store = write_store(tmp_path / "store", ratings=ratings)
    output_dir = tmp_path / "output"
    for _ in range(2):
        result_df = streams.stream_latest_ratings(
            spark, store, output_dir=str(output_dir)
        )
        assert [row[-1] for row in collect_rows(result_df)] == [6] * 5
    assert len(list(output_dir.glob("*/progress/commits/[0-9]*"))) == streams.BATCHES
    write_store(store, ratings=ratings[1:])
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_latest_ratings(spark, store, output_dir=str(output_dir))


@pytest.mark.parametrize(("files", "batches"), [(1, 3), (3, 3), (1, 0)])
def test_replay_processes_new_files_incrementally(spark, tmp_path, files, batches):
    harness = StreamHarness(spark, tables.latest_ratings, None, tmp_path)
    replay_dir = tmp_path / "copies"

    def replay_and_collect_counts():
        stream_df = replay_table(
            spark, str(harness.landing), schemas.RATINGS, str(replay_dir), batches
        )
        live_table = tables.latest_ratings(stream_df, Run(str(harness.output)))
        return collect_rows(live_table.finish().select("row_count"))

    for _ in range(files):
        harness.land([(1, 1, 4.0, at(2018))])
    assert replay_and_collect_counts() == [(files,)]
    harness.land([(1, 1, 4.0, at(2018))])
    assert replay_and_collect_counts() == [(files + 1,)]
    assert replay_dir.exists() == bool(batches)
    assert not (harness.output / "progress" / "state").exists()


def test_rerun_with_different_thresholds_refreshes_output(spark, small_store, tmp_path):
    for options in (
        {},
        {"threshold": 1.5, "min_relevance": 0.4, "exclude_tags": ()},
        {},
    ):
        actual_df = streams.stream_tag_allocation(
            spark, small_store, output_dir=str(tmp_path), batches=0, **options
        )
        expected_df = investment.tag_allocation(spark, small_store, **options)
        assert_rows_equal(actual_df, expected_df.select(*actual_df.columns))


def test_storage_stays_bounded_over_twenty_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    store = write_store(
        tmp_path / "store", movies=[(1, "A", 2000, [])], genome=[(7, 1, "a", 0.9)]
    )
    harness = StreamHarness(spark, tables.tag_allocation, store, tmp_path)
    tables_before = list_scratch_tables(spark)
    for user_id in range(20):
        harness.land([(user_id, 1, 4.0, at(2018))])
    harness.start().finish()
    assert len(list(harness.output.glob("tag_allocation/commits/[0-9]*"))) == 20
    assert len(list(harness.output.glob("tag_allocation/data/*"))) == 2
    assert len(list(harness.output.glob("movie_stats/data/*"))) <= 4
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_streams_preserve_session_config(spark, empty_store):
    conf_before = dict(spark.conf.getAll)
    streams.stream_yearly_tag_counts(spark, empty_store)
    assert dict(spark.conf.getAll) == conf_before
