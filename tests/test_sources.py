"""Tests for sources and sinks: text, CSV, Parquet, keyed tables and scratch storage."""

import bz2
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from reelfolio import schemas
from reelfolio.operators.genres import genre_slice
from reelfolio.sources import files, keyed_table, parquet, scratch, sheets
from reelfolio.sources.delivery import RawInput, scan_lines
from reelfolio.sources.keyed_table import KeyedTable
from tests.support import (
    assert_rows_equal,
    create_df,
    number_lines,
    list_part_files,
    collect_rows,
    list_scratch_tables,
    settings,
)

NAMES_SCHEMA = schemas.columns(key=LongType(), name=StringType())


def collect_ordered_lines(lines_df):
    numbered_lines = sorted(collect_rows(lines_df))
    assert len({line_number for line_number, _ in numbered_lines}) == len(
        numbered_lines
    )
    return [line for _, line in numbered_lines]


def test_scan_lines_drops_repeated_headers_and_tolerates_invalid_utf8(spark, tmp_path):
    path = tmp_path / "with space.csv"
    # Synthetic input: the byte 0xFF is not valid UTF-8.
    path.write_bytes(b"tag,name\r\n1,caf\xff\r\n\r\ntag,name\n2,\xc3\xa9")
    raw = scan_lines(spark, str(path))
    assert collect_rows(raw.body) == [(2, "1,caf\ufffd"), (3, ""), (5, "2,é")]
    assert collect_ordered_lines(raw.after_first) == [
        "1,caf\ufffd",
        "",
        "tag,name",
        "2,é",
    ]


@pytest.mark.parametrize("split_bytes", ["16", "999"])
def test_line_numbers_preserve_order_across_splits_and_files(
    spark, tmp_path, split_bytes
):
    lines = ["header"] + [""] * 70 + [str(number) for number in range(150)]
    (tmp_path / "0 empty.csv").write_text("")
    (tmp_path / "1 first.csv").write_text("\n".join(lines[:100]))
    (tmp_path / "2 100%.csv").write_text("\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        raw = scan_lines(spark, str(tmp_path))
        assert collect_ordered_lines(raw.lines) == lines
        assert (
            collect_ordered_lines(raw.after_first)
            == collect_ordered_lines(raw.body)
            == lines[1:]
        )


@pytest.mark.parametrize("folder", ["day={}", "day {}"])
def test_same_filename_in_two_directories_does_not_duplicate_lines(
    spark, tmp_path, folder
):
    for day, text in ((2, "head\nthird"), (1, "head\nfirst\nsecond")):
        (tmp_path / folder.format(day)).mkdir()
        (tmp_path / folder.format(day) / "part-0.csv").write_text(text)
    raw = scan_lines(spark, str(tmp_path))
    assert collect_ordered_lines(raw.body) == ["first", "second", "third"]
    assert raw.count_lines() == (5, 2)


@pytest.mark.parametrize("header", ["user,movie", "1,2", ""])
def test_raw_input_treats_any_first_line_as_header(spark, header):
    raw = RawInput(
        create_df(
            spark, number_lines(header, "3,4", "x", header, "x")[::-1], schemas.LINES
        )
    )
    assert (raw.header, raw.count_lines()) == (header, (5, 2))


def test_first_line_is_detected_when_small_files_share_a_partition(spark, tmp_path):
    lines = ["x" * length for length in range(1, 41)]
    for index, line in enumerate(lines):
        (tmp_path / f"{index:02}.csv").write_text(line)
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        assert (
            collect_ordered_lines(scan_lines(spark, str(tmp_path)).after_first)
            == lines[1:]
        )


def test_line_numbers_preserve_order_across_compressed_file_splits(spark, tmp_path):
    lines = [str(number // 8) for number in range(100_000)]
    path = tmp_path / "lines.csv.bz2"
    path.write_bytes(bz2.compress("\n".join(lines).encode(), compresslevel=1))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 3)}
    ):
        assert collect_ordered_lines(scan_lines(spark, str(path)).lines) == lines


def test_empty_text_file_has_no_lines(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert collect_rows(scan_lines(spark, str(tmp_path / "empty.csv")).body) == []


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_arbitrary_titles(spark, tmp_path, header):
    # Synthetic titles: random sequences of characters that need special handling in CSV.
    rng, chars = random.Random(0), [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\x00",
        "#",
        "é",
        "a",
    ]
    titles = [None, "", "null", "\U0001f3ac", "x" * 50_000]
    titles += ["".join(rng.choices(chars, k=rng.randrange(1, 7))) for _ in range(3000)]
    rows = [
        (i, None if i % 9 == 0 else i / 7, title, i) for i, title in enumerate(titles)
    ]
    path = str(tmp_path / "sheet")
    sheets.sink_csv(create_df(spark, rows, schemas.MOVIE_SHEET), path, header)
    assert_rows_equal(
        sheets.read_movie_stats_csv(spark, path, header), rows, tolerance=0
    )


def test_single_csv_is_sorted_and_overwritten_only_with_replace(spark, tmp_path):
    path = tmp_path / "report"
    df = spark.range(4, numPartitions=3)
    sheets.write_single_csv(df, str(path), [F.desc("id")])
    with pytest.raises(FileExistsError):
        sheets.write_single_csv(df, str(path), ["id"])
    assert [part.read_text() for part in list_part_files(path)] == ["3\n2\n1\n0\n"]
    sheets.write_single_csv(df, str(path), ["id"], header=True, replace=True)
    assert [part.read_text() for part in list_part_files(path)] == ["id\n0\n1\n2\n3\n"]


def test_single_csv_is_one_file_after_multi_partition_sort(spark, tmp_path):
    path = tmp_path / "report"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sheets.write_single_csv(
            spark.range(5000), str(path), [F.desc("id")], header=True
        )
    (part,) = list_part_files(path)
    assert part.read_text().split() == ["id", *map(str, range(4999, -1, -1))]


@pytest.mark.parametrize("header", [False, True])
def test_single_csv_is_read_in_multiple_partitions(spark, tmp_path, header):
    # Synthetic titles: random sequences of characters that need special handling in CSV.
    rng, chars = random.Random(0), [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "\x00",
        "#",
        "é",
        "a",
    ]
    titles = [
        None,
        "",
        *("".join(rng.choices(chars, k=rng.randrange(1, 7))) for _ in range(999)),
    ]
    rows = [(i, i / 7, title, i) for i, title in enumerate(titles)]
    path = str(tmp_path / "sheet")
    sheets.write_single_csv(
        create_df(spark, rows, schemas.MOVIE_SHEET), path, ["movie_id"], header
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        stats_df = sheets.read_movie_stats_csv(spark, path, header)
        assert_rows_equal(stats_df, rows, tolerance=0)
        assert stats_df.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize(
    "sink", [parquet.sink_parquet, parquet.sink_by_genre, sheets.sink_csv]
)
def test_sink_preserves_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path, sink
):
    path = tmp_path / "table"
    df = spark.range(1).withColumn("genre", F.lit("War"))
    sink(df, str(path))
    previous_files = {part.name: part.read_bytes() for part in path.rglob("part-*")}
    with pytest.raises(Exception, match="stopped"):
        sink(df.coalesce(1).filter(F.raise_error("stopped").isNull()), str(path))
    assert {
        part.name: part.read_bytes() for part in path.rglob("part-*")
    } == previous_files
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
    sink(df, str(path))
    assert not {part.name for part in path.rglob("part-*")} & set(previous_files)
    assert {part.name for part in (tmp_path / "_replaced").rglob("part-*")} == set(
        previous_files
    )


@pytest.mark.parametrize(
    "sink", [parquet.sink_parquet, parquet.sink_by_genre, sheets.sink_csv]
)
def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path, sink):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    df = spark.range(1).withColumn("genre", F.lit("War"))
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sink(df, str(path))
    assert unrelated_file.read_text() == "keep me"


def test_genre_sink_overwrites_all_partitions_and_supports_partition_pruning(
    spark, tmp_path
):
    path = str(tmp_path / "by_genre")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        parquet.sink_by_genre(
            create_df(spark, [("Horror", 0)], "genre string, id long"), path
        )
        rows = [("Sci-Fi", 1), ("War", 2)]
        written_df = parquet.sink_by_genre(
            create_df(spark, rows, "genre string, id long"), path
        )
    assert_rows_equal(written_df, rows)
    assert collect_rows(spark.read.parquet(f"{path}/genre=War")) == [(2,)]
    for part in list_part_files(Path(path, "genre=War")):
        part.write_text("made unreadable for the test")
    assert collect_rows(genre_slice(written_df, "Sci-Fi")) == rows[:1]


def test_scan_parquet_widens_types_and_rejects_schema_mismatch(spark, tmp_path):
    path = str(tmp_path / "table")
    parquet.sink_parquet(
        create_df(spark, [("a", 1, 2.0)], "name string, key int, extra double"), path
    )
    assert collect_rows(parquet.scan_parquet(spark, path, NAMES_SCHEMA)) == [(1, "a")]
    parquet.sink_parquet(create_df(spark, [("1",)], "key string"), path)
    with pytest.raises(
        schemas.SchemaError, match="key is string, not bigint; name is missing"
    ):
        parquet.scan_parquet(spark, path, NAMES_SCHEMA)


def test_stage_is_rebuilt_only_if_incomplete_or_stale(spark, tmp_path):
    path = str(tmp_path / "stage")

    def run_stage(df, **build_params):
        return parquet.load_or_build_table(
            spark, path, lambda: df, **build_params
        ).count()

    with pytest.raises(Exception, match="stopped"):
        run_stage(spark.range(1).filter(F.raise_error("stopped").isNull()), year=1)
    assert run_stage(spark.range(2), year=1) == 2
    assert run_stage(spark.range(3), year=1) == 2
    assert run_stage(spark.range(4), year=2) == 4


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    initial_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "b").write_text("two")
    assert files.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def open_table(spark, table_dir):
    return KeyedTable(spark, str(table_dir), NAMES_SCHEMA, ["key"])


def test_keyed_table_upserts_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    rng, expected = random.Random(0), {}
    assert collect_rows(open_table(spark, tmp_path).read()) == []
    for step, batch_size in enumerate([60, 2, 0, 2, 30, 30, 5]):
        changes = {
            key: rng.choice([None, f"step {step}"])
            for key in rng.sample(range(80), batch_size)
        }
        open_table(spark, tmp_path).upsert(
            create_df(spark, changes.items(), NAMES_SCHEMA), f"step-{step}"
        )
        expected |= changes
        current_df = open_table(spark, tmp_path).read()
        assert_rows_equal(current_df, list(expected.items()))
        assert len({Path(part).parent for part in current_df.inputFiles()}) <= 3


def test_keyed_table_ignores_duplicate_commit_label_and_failed_write(spark, tmp_path):
    open_table(spark, tmp_path).replace(
        create_df(spark, [(1, "first")], NAMES_SCHEMA), "start"
    )
    table = open_table(spark, tmp_path)
    updates_df = create_df(spark, [(1, "second")], NAMES_SCHEMA)
    table.upsert(updates_df, "start")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            updates_df.repartition(1).filter(F.raise_error("stopped").isNull()), "next"
        )
    assert collect_rows(open_table(spark, tmp_path).read()) == [(1, "first")]
    table.replace(updates_df, "next")
    current_df = table.read()
    assert collect_rows(current_df) == [(1, "second")]
    unused = table.unused_folders()
    assert unused and not any(
        folder in part for folder in unused for part in current_df.inputFiles()
    )


def test_keyed_table_rejects_concurrent_writer(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.upsert(create_df(spark, [(1, "early")], NAMES_SCHEMA), "one")
    with pytest.raises(FileExistsError, match="another job"):
        second_writer.upsert(create_df(spark, [(2, "late")], NAMES_SCHEMA), "other")
    assert collect_rows(open_table(spark, tmp_path).read()) == [(1, "early")]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (part,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in part


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    tables_before = list_scratch_tables(spark)
    source_df = parquet.sink_parquet(spark.range(3), f"{tmp_path}/own")
    with scratch.scratch_scope():
        first_df = scratch.materialize_and_release(source_df, source_df)
        second_df = scratch.materialize_and_release(first_df, first_df.union(first_df))
        third_df = scratch.materialize_with_cleanup(
            lambda: scratch.materialize(second_df).union(source_df)
        )
        assert len(list_scratch_tables(spark) - tables_before) == 2
        assert (source_df.count(), second_df.count(), third_df.count()) == (3, 6, 9)
    assert list_scratch_tables(spark) == tables_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
