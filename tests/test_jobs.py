"""End-to-end job tests covering outputs, recovery after interruption and idempotent reruns."""

import csv
from pathlib import Path

import pytest

from reelfolio import cli
from reelfolio.plans import (
    exploration,
    genres,
    genres_sql,
    ingest,
    ingest_sql,
    investment,
    investment_sql,
    maintenance,
    movies,
    tags,
)
from reelfolio.sources.delivery import TEXT_FILES
from reelfolio.sources.sheets import read_csv
from reelfolio.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    number_lines,
    list_part_files,
    collect_rows,
    write_store,
)


def write_text_delivery(store_dir, delivery_dir):
    delivery_dir.mkdir()
    with connect_duckdb(store_dir) as connection:
        for table, filename in TEXT_FILES.items():
            lines = connection.sql(
                f"SELECT line FROM {table} ORDER BY line_no"
            ).fetchall()
            (delivery_dir / filename).write_text(
                "".join(f"{line}\n" for (line,) in lines), encoding="utf-8"
            )
    return str(delivery_dir)


def read_report_column(output_dir, report_name, column):
    (part_file,) = list_part_files(Path(output_dir, f"{report_name}.csv"))
    with part_file.open(encoding="utf-8") as csv_file:
        return [float(row[column]) for row in csv.DictReader(csv_file)]


def interrupt_before(monkeypatch, target, step):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(target, step, raise_interrupted)
    return pytest.raises(InterruptedError)


def test_ingest_text_delivery_recovers_from_partial_write(
    spark, awkward_store, tmp_path
):
    delivery_dir = write_text_delivery(awkward_store, tmp_path / "raw")
    output_dir = tmp_path / "store"
    ingest.ingest_ratings(spark, delivery_dir, output_dir=str(output_dir))
    (output_dir / "genome.parquet" / "_temporary").mkdir(parents=True)
    (output_dir / "genome.parquet" / "part-0.parquet").write_text(
        "half a file, made up for the test"
    )
    reconciliation_df = ingest.ingest_delivery(
        spark, delivery_dir, output_dir=str(output_dir)
    )
    store = Store(spark, str(output_dir))
    assert_matches_sql(
        reconciliation_df, ingest_sql.LINE_COUNT_RECONCILIATION, awkward_store
    )
    assert_matches_sql(store.ratings, ingest_sql.CLEAN_RATINGS, awkward_store)
    assert_matches_sql(store.user_tags, ingest_sql.ONE_WORD_USER_TAGS, awkward_store)
    assert_matches_sql(store.movies, ingest_sql.CLEAN_MOVIES, awkward_store)
    assert_matches_sql(store.genome, ingest_sql.CLEAN_GENOME, awkward_store)


def test_ingest_delivery_can_deduplicate_movies_by_id(spark, awkward_store, tmp_path):
    ingest.ingest_delivery(
        spark, awkward_store, output_dir=str(tmp_path), unique_movies=True
    )
    assert_matches_sql(
        Store(spark, str(tmp_path)).movies, ingest_sql.LATEST_MOVIES, awkward_store
    )


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("job", "table", "unwanted", "malformed", "reason"),
    [
        (ingest.ingest_ratings, "rating_lines", "1,2,3.0,0", "1,2,abc,5", "bad_rating"),
        (
            ingest.quarantine_rating_lines,
            "rating_lines",
            "1,2,3.0,0",
            "1,2",
            "too_few_fields",
        ),
        (ingest.ingest_user_tags, "tag_lines", '1,2,"a,b",5', "1,2,fine,", "bad_epoch"),
        (ingest.ingest_movies, "movie_lines", "1,(1999),War", "x,A,War", "bad_movie"),
        (ingest.ingest_genome, "genome_lines", "head", "1,99,0.5", "unknown_tag"),
    ],
)
def test_strict_mode_fails_on_malformed_lines_only(
    spark, tmp_path, job, table, unwanted, malformed, reason
):
    tolerated_dir = write_store(
        tmp_path / "tolerated", **{table: number_lines("head", unwanted, "head")}
    )
    job(spark, tolerated_dir, on_error="fail")
    malformed_dir = write_store(
        tmp_path / "broken", **{table: number_lines("head", malformed)}
    )
    with pytest.raises(
        Exception, match=rf"line 8 is malformed \({reason}\): {malformed}"
    ):
        job(spark, malformed_dir, on_error="fail")


def test_failed_strict_ingest_preserves_existing_table(spark, tmp_path):
    valid_dir = write_store(
        tmp_path / "good", rating_lines=number_lines("head", "1,2,3.0,5", "1,3,4.0,5")
    )
    malformed_dir = write_store(
        tmp_path / "broken", rating_lines=number_lines("head", "1,2,abc,5")
    )
    output_dir = str(tmp_path / "store")
    existing_rows = collect_rows(
        ingest.ingest_ratings(spark, valid_dir, output_dir=output_dir)
    )
    with pytest.raises(Exception, match="malformed"):
        ingest.ingest_ratings(
            spark, malformed_dir, output_dir=output_dir, on_error="fail"
        )
    assert len(existing_rows) == 2
    assert_rows_equal(Store(spark, output_dir).ratings, existing_rows)


def test_rebalance_resumes_and_writes_updated_store(
    spark, small_store, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, interrupt_before(
        patch, investment, "save_report"
    ):
        investment.delivery_rebalance(spark, small_store, output_dir=output_dir)
    committed_files = list_part_files(tmp_path / "ratings.parquet")
    rebalance_df = investment.delivery_rebalance(
        spark, small_store, output_dir=output_dir
    )
    assert (
        committed_files
        and list_part_files(tmp_path / "ratings.parquet") == committed_files
    )
    assert_matches_sql(rebalance_df, investment_sql.REBALANCED_SHARES, small_store)
    allocations = read_report_column(output_dir, "rebalance", "new_allocation")
    assert allocations == sorted(allocations, reverse=True) and sum(
        allocations
    ) == pytest.approx(100)
    upserted_df = maintenance.upsert_ratings(spark, small_store).drop("origin")
    assert_rows_equal(Store(spark, output_dir).ratings, upserted_df)
    with pytest.raises(ValueError, match="other than the store"):
        investment.delivery_rebalance(spark, output_dir, output_dir=f"{output_dir}/")


def test_investment_plan_resumes_from_saved_stats(
    spark, small_store, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    stats_path = tmp_path / "movie_stats.parquet"
    with monkeypatch.context() as patch, interrupt_before(
        patch, investment, "save_report"
    ):
        investment.investment_plan(spark, small_store, output_dir=output_dir)
    committed_files = list_part_files(stats_path)
    plan_df = investment.investment_plan(spark, small_store, output_dir=output_dir)
    assert committed_files and list_part_files(stats_path) == committed_files
    assert_matches_sql(plan_df, investment_sql.INVESTMENT_PLAN, small_store)
    for kind in ("tag", "genre"):
        allocations = sorted(
            (row[3] for row in collect_rows(plan_df) if row[0] == kind), reverse=True
        )
        assert (
            read_report_column(output_dir, f"{kind}_allocation", "allocation")
            == allocations
        )
    investment.investment_plan(
        spark, small_store, output_dir=output_dir, current_year=2025
    )
    assert list_part_files(stats_path) != committed_files


def test_delivery_pipeline_rebuilds_only_missing_or_stale_tables(
    spark, small_store, tmp_path, monkeypatch
):
    delivery_dir = write_text_delivery(small_store, tmp_path / "raw")
    output_dir = tmp_path / "out"

    def run_pipeline():
        return investment.delivery_to_tag_allocation(
            spark, delivery_dir, output_dir=str(output_dir)
        )

    def list_table_files():
        return {
            table.stem: list_part_files(table) for table in output_dir.glob("*.parquet")
        }

    with monkeypatch.context() as patch, interrupt_before(
        patch, investment, "movie_dispersion"
    ):
        run_pipeline()
    files_after_interrupt = list_table_files()
    assert set(files_after_interrupt) == {"ratings", "movies", "genome"}
    assert_matches_sql(
        run_pipeline(), investment_sql.DELIVERED_TAG_ALLOCATION, small_store
    )
    files_after_resume = list_table_files()
    assert all(
        files_after_resume[name] == files
        for name, files in files_after_interrupt.items()
    )
    with Path(delivery_dir, "ratings.csv").open("a") as ratings_file:
        ratings_file.write("1,407,5.0,1500000000\n")
    run_pipeline()
    rebuilt = {
        name
        for name, files in list_table_files().items()
        if files != files_after_resume[name]
    }
    assert rebuilt == {"ratings", "movie_stats"}


def test_reports_and_tables_are_written_to_output_dir(spark, small_store, tmp_path):
    output_dir = str(tmp_path)
    exploration.exploration_report(spark, small_store, output_dir=output_dir)
    years = read_report_column(output_dir, "tags_per_year", "year")
    assert years and years == sorted(years)
    yearly_stats_df = exploration.yearly_rating_stats(
        spark, small_store, output_dir=output_dir
    )
    years = sorted(row[0] for row in collect_rows(yearly_stats_df))
    assert read_report_column(output_dir, "ratings_per_year", "rating_year") == years
    selected_df = investment.tag_reliability(
        spark, small_store, output_dir=output_dir
    ).filter("selected")
    assert set(read_report_column(output_dir, "reliable_tags", "tag_id")) == {
        row[0] for row in collect_rows(selected_df)
    }
    weights_df = tags.tag_movie_weights(spark, small_store, output_dir=output_dir)
    exported_df = read_csv(
        spark, f"{output_dir}/tag_movie_weights.csv", weights_df.schema, header=True
    )
    assert_rows_equal(exported_df, weights_df)
    catalogue_df = genres.genre_catalogue(
        spark, small_store, genre="Sci-Fi", output_dir=output_dir
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/sci_fi_movies.parquet"), catalogue_df
    )


def test_combines_saved_genre_datasets_without_source_store(
    spark, awkward_store, tmp_path
):
    genres.genre_datasets(spark, awkward_store, output_dir=str(tmp_path))
    combined_df = genres.combine_genre_datasets(
        spark, "no such store", datasets_dir=str(tmp_path)
    )
    assert_matches_sql(combined_df, genres_sql.ACTION_AND_WESTERN_STATS, awkward_store)


def test_only_multi_file_export_overwrites_existing_csv(spark, small_store, tmp_path):
    expected = collect_rows(
        movies.movie_stats_export(spark, small_store, output_dir=str(tmp_path))
    )
    assert len(list_part_files(tmp_path / "movie_sheet.csv")) == 1
    with pytest.raises(FileExistsError):
        movies.movie_stats_export(spark, small_store, output_dir=str(tmp_path))
    rerun_df = movies.movie_stats_export(
        spark, small_store, output_dir=str(tmp_path), one_file=False
    )
    assert_rows_equal(rerun_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_ratings,
        maintenance.upsert_movies,
        maintenance.refresh_movie_stats,
    ],
)
def test_merge_is_idempotent_when_interrupted_or_replayed(
    spark, awkward_store, tmp_path, monkeypatch, job
):
    expected = collect_rows(job(spark, awkward_store))
    with monkeypatch.context() as patch, interrupt_before(
        patch, maintenance.KeyedTable, "_compacted"
    ):
        job(spark, awkward_store, output_dir=str(tmp_path / "target"))
    assert_rows_equal(
        job(spark, awkward_store, output_dir=str(tmp_path / "target")), expected
    )
    delivery_dir = write_text_delivery(awkward_store, tmp_path / "sent again")
    replayed_df = job(
        spark,
        awkward_store,
        delivery_dir=delivery_dir,
        output_dir=str(tmp_path / "target"),
    )
    assert_rows_equal(replayed_df, expected)


def test_deliveries_merge_incrementally_without_source_ratings(spark, tmp_path):
    movie_rows = [(1, "A", 2000, [])]
    store = write_store(
        tmp_path / "store", movies=movie_rows, ratings=[(1, 1, 2.0, at(2018, 1, 1))]
    )

    def merge_delivery(job, name, *lines):
        delivery_dir = write_store(
            tmp_path / name, rating_lines=number_lines("head", *lines)
        )
        return job(
            spark, store, delivery_dir=delivery_dir, output_dir=str(tmp_path / "target")
        )

    for job in (maintenance.refresh_movie_stats, maintenance.upsert_ratings):
        merge_delivery(job, "first", "1,1,4.0,1520000000")
    write_store(store, movies=movie_rows)
    second_batch = ("1,1,1.0,1519999999", "2,1,5.0,1520000000")
    stats_df = merge_delivery(maintenance.refresh_movie_stats, "second", *second_batch)
    assert_rows_equal(stats_df, [(1, 4, 3.0, 2.5**0.5, 3)])
    latest_df = merge_delivery(
        maintenance.upsert_ratings, "second", *second_batch
    ).drop("rated_at")
    assert_rows_equal(latest_df, [(1, 1, 4.0, "delivered"), (2, 1, 5.0, "delivered")])


def test_reordered_and_rolled_back_movie_deliveries_are_applied(spark, tmp_path):
    store = write_store(tmp_path / "store")
    output_dir = tmp_path / "target"

    def upsert_titles(*titles):
        lines = number_lines("head", *(f"1,{title} (2000),War" for title in titles))
        delivery_dir = write_store(tmp_path / "".join(titles), movie_lines=lines)
        merged_df = maintenance.upsert_movies(
            spark, store, delivery_dir=delivery_dir, output_dir=output_dir
        )
        return merged_df.first().title, len(list(output_dir.glob("*/commits/[0-9]*")))

    assert upsert_titles("A", "B") == ("B", 2)
    assert upsert_titles("B", "A") == ("A", 3)
    assert upsert_titles("A", "B") == ("B", 4)
    assert upsert_titles("A", "B") == ("B", 4)


def test_cli_runs_job_with_options(spark, small_store, tmp_path, capsys):
    save_path = str(tmp_path / "shares")
    cli.main(
        [
            "tag_allocation",
            small_store,
            "--threshold",
            "4",
            "--exclude-tags",
            "--save",
            save_path,
        ]
    )
    assert "decision_score" in capsys.readouterr().out
    expected_df = investment.tag_allocation(
        spark, small_store, threshold=4, exclude_tags=()
    )
    assert_rows_equal(spark.read.parquet(save_path), expected_df)


def test_cli_parses_all_option_types():
    parse = cli.build_parser().parse_args
    as_of = at(2020, 1, 2)
    assert parse(["rating_hotness", "in", "--as-of", as_of.isoformat()]).as_of == as_of
    assert parse(["established_movies", "in", "--below", "50"]).below == 50
    args_with_output = ["in", "--output-dir", "out"]
    assert (
        parse(["movie_stats_export", *args_with_output, "--no-one-file"]).one_file
        is False
    )
    assert (
        parse(["ingest_delivery", *args_with_output, "--on-error", "fail"]).on_error
        == "fail"
    )
    for name, job in cli.JOBS.items():
        args = (
            args_with_output if "output_dir" in (job.__kwdefaults__ or {}) else ["in"]
        )
        assert parse([name, *args]).job == name


def test_cli_requires_output_dir_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        cli.main(["investment_plan", "in"])
    assert "--output-dir" in capsys.readouterr().err
