"""Check column expressions against hand-computed values and pure Python implementations."""

import math
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF
from reelfolio.functions import arrays, dates, scoring, text
from reelfolio.functions.aggregates import std_dev
from tests.support import assert_rows_equal, at, create_df, collect_rows


def apply(spark, function, values, dtype="string"):
    df = create_df(spark, [(value,) for value in values], f"v {dtype}")
    return [result for (result,) in collect_rows(df.select(function(F.col("v"))))]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('",a \\é', max_size=12), min_size=50, max_size=50))
def test_split_quoted_splits_on_commas_followed_by_even_quote_count(spark, lines):
    def reference_split(line):
        offsets = [
            i
            for i, char in enumerate(line)
            if char == "," and line[i:].count('"') % 2 == 0
        ]
        return [line[a + 1 : b] for a, b in zip([-1, *offsets], [*offsets, len(line)])]

    assert apply(spark, text.split_quoted, lines) == [
        reference_split(line) for line in lines
    ]


def test_split_quoted_handles_line_with_many_quotes(spark):
    title = '"' + '"",' * 100_000 + '"'
    assert apply(spark, text.split_quoted, [f"1,{title},Drama"]) == [
        ["1", title, "Drama"]
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.release_year,
            {"A (1984) (2001)": 1984, "A (2007-2010)": 9999, "A 1999": 9999},
        ),
        (
            text.strip_year,
            {"A (1984) (2001)": "A", '"A, The (1994)"': '"A, The "', "\t(1999)": ""},
        ),
        (
            text.unquote,
            {'"a ""b"""': 'a "b"', '"': '"', '""': "", '"""': '"', 'a""b': 'a""b'},
        ),
        (
            text.split_genres,
            {"A|B": ["A", "B"], "|A|| B||": ["", "A", "", " B"], "|": [], "": []},
        ),
        (
            text.normalise_tag,
            {"Sci-Fi": "sci fi", '"a, b"': "a  b", "a\U0001f3acb": "a b"},
        ),
        (text.ascii_lower, {"ABC": "abc", "ÉCOLE \u212a": "École \u212a", None: None}),
        (text.trim_padding, {"\x00\t a b \x1f": "a b", "\xa0a\x7f": "\xa0a\x7f"}),
        (
            text.words,
            {" A\x0bB  a\xa0b ": ["a", "b", "a\xa0b"], "ΟΔΟΣ I": ["οδος", "i"], "": []},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_year_decay_is_null_for_next_year_and_negative_for_later_years(spark):
    times = [at(2017, 12, 31, 23, 59, 59), at(2018, 1, 1), at(2019), at(2020), None]
    decayed = apply(
        spark, lambda ts: scoring.year_decay(F.lit(4.0), ts), times, "timestamp"
    )
    assert decayed == [2.0, 4.0, None, -4.0, None]


def test_date_functions_use_utc_including_before_epoch(spark):
    times = [at(1969, 12, 31, 23, 59, 59), at(2018, 9, 30, 23, 59, 59), at(2018, 10, 1)]
    assert apply(spark, dates.utc_year, times, "timestamp") == [1969, 2018, 2018]
    week_starts = [date(1969, 12, 29), date(2018, 9, 24), date(2018, 10, 1)]
    assert apply(spark, dates.week_start, times, "timestamp") == week_starts


def test_age_rounds_to_nearest_week(spark):
    times = [AS_OF - timedelta(days=days) for days in (-4, -3, 3, 4, 10, 11)]
    assert apply(spark, dates.age_in_weeks, times, "timestamp") == [-1, 0, 0, 1, 1, 2]


@pytest.mark.parametrize(
    "as_of",
    [
        datetime(2020, 1, 15),
        datetime(2020, 1, 15, 9, tzinfo=timezone(timedelta(hours=9))),
    ],
)
def test_as_of_accepts_naive_and_timezone_aware_datetimes(spark, as_of):
    times = [at(2020, 1, 1), at(2020, 1, 1, 0, 0, 1), at(2021), None]
    weeks = apply(spark, lambda ts: dates.elapsed_weeks(ts, as_of), times, "timestamp")
    assert weeks == [2, 1, 0, None]


@pytest.mark.parametrize(("recent", "first_week"), [("null", None), ("undecayed", 1.0)])
def test_rating_hotness_decays_to_zero(spark, recent, first_week):
    times = [AS_OF - timedelta(weeks=weeks) for weeks in (1, 2, 11)] + [None]
    score_func = partial(scoring.rating_hotness, F.lit(2.0), recent=recent)
    hotness = apply(spark, score_func, times, "timestamp")
    assert hotness == [first_week, pytest.approx(math.exp(-8)), 0.0, None]


def test_engagement_hotness_handles_counter_overflow(spark):
    def compute_scores(count):
        counts = [count] * 4
        hotness = scoring.engagement_hotness(counts, dates.timestamp_literal(AS_OF))
        return F.array(scoring.engagement(counts), hotness)

    assert apply(spark, compute_scores, [2**62], "long") == [
        [None, pytest.approx(math.log(10 * 2**62))]
    ]


def test_popularity_weight(spark):
    stats = [(2.907754010695187, 374), (3.652908677283068, 12308), (5.0, 1), (None, 0)]
    stats_df = create_df(spark, stats, "mean double, count long")
    weights_df = stats_df.select(
        scoring.popularity_weight(F.col("mean"), F.col("count"))
    )
    assert_rows_equal(
        weights_df, [(17.22627855531632,), (34.40311122444177,), (0.0,), (None,)]
    )


def test_array_any_never_returns_null(spark):
    inputs = [["a", "bb"], ["a", None], [None], [], None]
    actual = apply(
        spark,
        lambda v: arrays.array_any(v, lambda x: x != "a"),
        inputs,
        "array<string>",
    )
    assert actual == [True, False, False, False, False]


def test_std_dev_of_equal_values_is_zero_across_partitions(spark):
    df = spark.range(3001, numPartitions=7).withColumn(
        "value", (F.col("id") % 40 + 1) / 7
    )
    stddev_df = df.groupBy("value").agg(std_dev(F.col("value")).alias("spread"))
    assert {stddev for _, stddev in collect_rows(stddev_df)} == {0.0}
