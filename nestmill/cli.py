"""Command-line interface to list jobs or run one on a directory of input tables or JSON files."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from nestmill import plans, streaming
from nestmill.sources.api import HttpApi
from nestmill.sources.warehouse import Warehouse

# Help text for a job's input, keyed by the name of the job's second parameter.
_SOURCES = {
    "folder": "the folder of the input tables",
    "files": "a folder of files with one JSON value per line",
}

# Option converters, keyed by the type of the parameter's default value.
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    type(None): str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs(source: str = "folder") -> dict[str, Callable[..., DataFrame]]:
    """Find the public job functions that require only ``spark`` and the given ``_SOURCES`` parameter."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and required == ["spark", source]
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    jobs = {
        name: job for source in _SOURCES for name, job in discover_jobs(source).items()
    }
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    spark = (
        SparkSession.builder.appName(f"nestmill {name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    warehouse_dir = options.pop("warehouse", None)
    namespace = options.pop("namespace", None)
    if warehouse_dir:
        options["warehouse"] = Warehouse(spark, warehouse_dir, namespace)
    result_df = jobs[name](spark, input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nestmill", description="Turn nested JSON into relational tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "input", help=_SOURCES[list(inspect.signature(job).parameters)[1]]
        )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name == "warehouse":
                command.add_argument(
                    flag,
                    help="the folder for the job's tables (default: a scratch folder)",
                )
                command.add_argument(
                    "--namespace", default="nestmill", help="the tables' SQL namespace"
                )
            elif parameter.name == "api":
                command.add_argument(
                    "--live",
                    dest="api",
                    action="store_const",
                    const=HttpApi(),
                    help="call the URLs",
                )
            elif default is False:
                command.add_argument(flag, action="store_true")
            elif converter := _OPTION_TYPES.get(type(default)):
                command.add_argument(
                    flag, type=converter, default=default, help="default: %(default)s"
                )
    return parser
