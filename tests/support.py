"""Test helpers for building small stores, comparing results and reading Spark metrics."""

import math
import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfolio import schemas
from reelfolio.sources.delivery import TEXT_FILES

SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "user_tags": schemas.USER_TAGS,
    "genome": schemas.GENOME,
    "tracks": schemas.TRACKS,
    **dict.fromkeys(TEXT_FILES, schemas.LINES),
}

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "decimal(38,0)": "DECIMAL(38,0)",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def at(year, month=6, day=15, *time_parts):
    """Return a timezone-aware UTC datetime."""
    return datetime(year, month, day, *time_parts, tzinfo=timezone.utc)


def number_lines(*lines):
    """Assign increasing, non-consecutive line numbers to the lines."""
    return [(5 + 3 * index, line) for index, line in enumerate(lines)]


def create_arrow_table(rows, schema):
    """Create an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples; `schema` may be a DDL string."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema))


def write_store(store_dir, **tables):
    """Write every store table as Parquet; omitted tables are written empty."""
    Path(store_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            Path(store_dir, f"{name}.parquet"),
        )
    return str(store_dir)


def connect_duckdb(store_dir):
    """Open a DuckDB connection with the store's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(store_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def get_physical_plan(df):
    """Return the physical plan as `explain` prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def collect_rows(df):
    """Check the plan is scalable, then collect rows as tuples with naive UTC timestamps."""
    assert_scalable(df)
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert the rows match, ignoring order. Each input is a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query, store_dir):
    """Assert `df` has the columns, types and rows that `query` returns on the store in DuckDB."""
    with connect_duckdb(store_dir) as connection:
        expected = connection.sql(query)
        actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows_equal(df, expected.fetchall())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_part_files(directory):
    """List the Spark part files in a directory, sorted by name."""
    return sorted(Path(directory).glob("part-*"))


def _sum_plan_metric(spark, job, metric_name, node_filter):
    """Run `job` and sum a SQL metric over the plan nodes matching `node_filter`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    previous_ids, total = get_execution_ids(), 0
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        job().write.format("noop").mode("append").save()
    for execution_id in get_execution_ids() - previous_ids:
        metrics_text = status_store.executionMetrics(execution_id).mkString(
            "", ";", ";"
        )
        values = dict(re.findall(r"(\d+) -> ([\d,]+);", metrics_text))
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node_filter(node):
                for metric in as_list(node.metrics()):
                    if metric.name() == metric_name:
                        total += int(
                            values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
    return total


def count_table_rows_read(spark, job, table_name):
    """Run `job` and count the rows returned by all Parquet scans of the named table."""

    def is_table_scan(node):
        return (
            node.name().startswith("Scan parquet")
            and f"/{table_name}.parquet" in node.desc()
        )

    return _sum_plan_metric(spark, job, "number of output rows", is_table_scan)


def count_rows_scanned(spark, job):
    """Run `job` and count all scanned rows, including batches and the job's own tables."""
    metric_name = "number of output rows"
    return _sum_plan_metric(
        spark, job, metric_name, lambda node: node.name().startswith("Scan")
    )


def count_rows_shuffled(spark, job):
    """Run `job` and return the total shuffle records written."""
    metric_name = "shuffle records written"
    return _sum_plan_metric(
        spark, job, metric_name, lambda node: node.name() == "Exchange"
    )


def count_bytes_shuffled(spark, job):
    """Run `job` and return the total shuffle bytes written."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job().write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = {stage for job_info in job_infos for stage in job_info.stageIds}
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def list_scratch_tables(spark):
    """Return the paths of the intermediate tables currently in the checkpoint directory."""
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("intermediates-*/table-*")
    )
