"""Job entry points that compute a result from a directory of tables.

Every job is called as `job(spark, data_dir, **parameters)` and returns a DataFrame. Jobs that
write output accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `NAME_sql.py` with equivalent DuckDB reference queries for the tests.
"""
