"""Tests that the ratings upsert keeps the correct records without redundant scans or shuffles."""

import pytest

from reelfolio.operators.joins import BROADCAST_SETTING
from reelfolio.plans import maintenance
from tests.support import (
    assert_rows_equal,
    at,
    number_lines,
    count_rows_scanned,
    count_rows_shuffled,
    settings,
    write_store,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "0",
}


def line(user_id, rating, year):
    """Build a synthetic raw rating line for movie 1."""
    return f"{user_id},1,{rating},{int(at(year).timestamp())}"


def test_upsert_shuffles_large_delivery_once_and_rereads_inserts_once(spark, tmp_path):
    num_stored = 1000
    num_delivered = 500
    num_updated = 10
    first_user_id = num_stored - num_updated
    store_dir = write_store(
        tmp_path,
        ratings=[(user, 1, 3.0, at(2017)) for user in range(num_stored)],
        rating_lines=number_lines(
            "head", *(line(first_user_id + i, 4.0, 2018) for i in range(num_delivered))
        ),
    )

    def run_upsert():
        return maintenance.upsert_ratings(spark, store_dir)

    input_rows = num_stored + 2 * (num_delivered + 1)
    merge_rows = num_stored + num_delivered
    result_rows = num_stored + num_delivered + num_updated
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_rows_scanned(spark, run_upsert)
            == input_rows + merge_rows + result_rows
        )
        assert (
            count_rows_shuffled(spark, run_upsert) < 3 * num_stored + 2 * num_delivered
        )


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_upsert_handles_nulls_duplicates_and_malformed_lines(spark, tmp_path, options):
    null_user_rows = [(None, 1, 2.0, at(2016)), (None, 1, 1.0, at(2017))]
    ratings = [
        (1, 1, 5.0, None),
        (2, 1, None, at(2018)),
        (3, 1, 5.0, at(2017)),
        *null_user_rows,
    ]
    lines = [
        line(user, rating, 2017)
        for user in (1, 2, 3, 4, "")
        for rating in (1.0, 2.0, 2.0)
    ]
    store_dir = write_store(
        tmp_path, ratings=ratings * 2, rating_lines=number_lines("h", None, "", *lines)
    )
    with settings(spark, options):
        original_conf = dict(spark.conf.getAll)
        merged_df = maintenance.upsert_ratings(spark, store_dir).select(
            "user_id", "rating", "origin"
        )
        upserted_rows = [(user, 2.0, "delivered") for user in (1, 3, 4)]
        assert_rows_equal(
            merged_df, [*upserted_rows, (2, None, "stored"), (None, 1.0, "stored")]
        )
        assert dict(spark.conf.getAll) == original_conf


def test_upsert_commits_each_delivery_exactly_once(spark, tmp_path):
    store_dir = write_store(tmp_path / "store", ratings=[(1, 1, 3.0, at(2017))])
    output_dir = tmp_path / "target"

    def run_upsert(delivery_name, *lines):
        delivery_dir = write_store(
            tmp_path / delivery_name, rating_lines=number_lines(*lines)
        )
        merged_df = maintenance.upsert_ratings(
            spark, store_dir, delivery_dir=delivery_dir, output_dir=output_dir
        )
        ratings = [row.rating for row in sorted(merged_df.collect())]
        return ratings, len(list(output_dir.glob("*/commits/[0-9]*")))

    insert_lines = [line(2, 4.0, 2017), line(3, 5.0, 2017)]
    assert run_upsert("empty") == ([3.0], 2)
    assert run_upsert("inserts", "head", *insert_lines) == ([3.0, 4.0, 5.0], 3)
    assert run_upsert("updates", "head", line(1, 1.0, 2018), line(2, 2.0, 2018)) == (
        [1.0, 2.0, 5.0],
        4,
    )
    assert run_upsert("again", "head", *reversed(insert_lines)) == ([1.0, 2.0, 5.0], 4)
