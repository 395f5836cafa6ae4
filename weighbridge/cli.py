"""Command-line interface: ``python -m weighbridge JOB DATA_DIR [options]``.

Each job's options come from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators.ahp.preferences import Preferences
from weighbridge.operators.ahp.weights import RandomIndex
from weighbridge.operators.discount.terms import Policy
from weighbridge.operators.uplift.tuning import Grid
from weighbridge.plans import (
    ahp,
    discount,
    records,
    streams,
    timeseries,
    trials,
    uplift,
)
from weighbridge.session import build_session
from weighbridge.sources.tables import write_table

Job = Callable[..., DataFrame]

JOB_MODULES = (discount, records, trials, uplift, ahp, timeseries, streams)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "weighbridge", description="Decision analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result, not just show it"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and show or save its result."""
    job, arg_values = args.function, vars(args)

    def resolve_option(option: inspect.Parameter):
        if option.annotation is Policy:
            return Policy(
                *[arg_values[field.name] for field in dataclasses.fields(Policy)]
            )
        return arg_values[option.name]

    job_kwargs = {
        option.name: resolve_option(option) for option in _get_job_options(job)
    }
    result = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        write_table(result, args.save)
    else:
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("weighbridge").setLevel(logging.INFO)
    with build_session(f"weighbridge {args.job}") as spark:
        run_job(spark, args)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is Policy:
        for field in dataclasses.fields(Policy):
            _add_option(parser, field.name, field.type, field.default)
    elif annotation is Preferences:
        parser.add_argument(
            flag, type=Preferences.from_file, default=default, metavar="JSON_FILE"
        )
    elif annotation is RandomIndex:
        parser.add_argument(flag, type=_by_size, default=default, metavar="JSON")
    elif annotation == Grid | None:
        parser.add_argument(flag, type=json.loads, metavar="JSON")
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=annotation, required=True)
    else:
        parser.add_argument(
            flag,
            type=(typing.get_args(annotation) or [annotation])[0],
            nargs="+" if typing.get_origin(annotation) is Sequence else None,
            default=default,
            help=None if default is None else "default: %(default)s",
        )


def _by_size(text: str) -> RandomIndex:
    return {int(size): value for size, value in json.loads(text).items()}
