"""CLI entry point: ``python -m tillhouse <job> <folder> [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.scratch import scratch_scope
from tillhouse.session import build_session
from tillhouse.sources.layer import Layer

_PACKAGES = (
    "plans",
    "staging",
    "quality",
    "warehouse",
    "analytics",
    "predict",
    "streaming",
)
_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs(
    packages: Sequence[str] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    packages: Sequence[str] = _PACKAGES,
) -> int:
    """Run one job and show or save its result. Return exit code 1 if the job raises a ``TillhouseError``."""
    jobs = discover_jobs(packages)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    save_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or build_session(settings=spark_conf)
    try:
        with scratch_scope(spark):
            result = jobs[job_name](spark, **options)
            (
                Layer(spark, save_path).publish(job_name, result)
                if save_path
                else result
            ).show(num_rows, truncate=60)
    except TillhouseError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job, and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="LAYER",
            help="also store the whole result as a table of this layer",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    arg_type = (get_args(type_hint) or (type_hint,))[0]
    arg_options = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **arg_options)
        return
    default_help = (
        "none, so nothing is kept" if parameter.name == "output" else "%(default)s"
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help=f"default: {default_help}", **arg_options
    )
