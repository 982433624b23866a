"""Run any job from the command line: `python -m reelfolio JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from reelfolio.plans import (
    charts,
    estimates,
    exploration,
    genres,
    ingest,
    investment,
    learning,
    maintenance,
    movies,
    streams,
    tags,
)
from reelfolio.sources.parquet import sink_parquet

_JOB_MODULES = (
    ingest,
    investment,
    movies,
    tags,
    genres,
    charts,
    exploration,
    estimates,
    maintenance,
    streams,
    learning,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return `add_argument` kwargs for a type annotation, or None if the CLI cannot parse it."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "*"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is datetime:
        return {"type": datetime.fromisoformat}
    return {"type": annotation} if annotation in (int, float, str) else None


def _add_job_parser(subparsers: Any, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="folder of the store or of the delivery")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    type_hints = get_type_hints(job)
    for parameter, default in (job.__kwdefaults__ or {}).items():
        if parameter == "output_dir":
            parser.add_argument(
                "--output-dir", required=True, help="folder for what it writes"
            )
        elif (kwargs := _argparse_kwargs(type_hints[parameter])) is not None:
            flag = "--" + parameter.replace("_", "-")
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword parameter."""
    parser = argparse.ArgumentParser(prog="reelfolio", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job on the session configured by `spark-submit` and print the first result rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    spark = (
        SparkSession.builder.appName(f"reelfolio {name}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )
    result_df = jobs[name](spark, **options)
    if save_path:
        result_df = sink_parquet(result_df, save_path)
    if n_rows:
        result_df.show(n_rows, truncate=60)
