"""Run a job on a data directory. The job's keyword-only parameters are exposed as CLI options.

Pass strings as is, and lists, mappings and search criteria as JSON. Use ``null`` to unset an option.
"""

import argparse
import dataclasses
import inspect
import json
import signal
import threading
import types
import typing
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campusworks.jobs import JOBS, Job, get_required_options
from campusworks.plans.maps.roads import RoadNetwork
from campusworks.session import build_session
from campusworks.sources.formats import FILE_FORMATS, write_files
from campusworks.streaming.runner import TriggerConfig


def _get_union_members(annotation: object) -> tuple:
    is_union = typing.get_origin(annotation) in (types.UnionType, typing.Union)
    return typing.get_args(annotation) if is_union else (annotation,)


def parse_option(annotation: object, text: str) -> object:
    """Parse a CLI option string according to its parameter's type annotation."""
    allowed_types = _get_union_members(annotation)
    if text == "null" and types.NoneType in allowed_types:
        return None
    if str in allowed_types:
        return text
    if allowed_types[0] in (int, float, Decimal):
        return allowed_types[0](text)
    value = json.loads(text, parse_float=Decimal)
    if dataclasses.is_dataclass(allowed_types[0]):
        return allowed_types[0](**value)
    element_type = typing.get_args(allowed_types[0])[0]
    return (
        [element_type(**fields) for fields in value]
        if dataclasses.is_dataclass(element_type)
        else value
    )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--result-dir",
        help="new folder for the job's result; without it, its first rows are shown",
    )
    parser.add_argument("--result-format", choices=FILE_FORMATS, default="parquet")
    for parameter in inspect.signature(job).parameters.values():
        is_table_input = any(
            member in (DataFrame, RoadNetwork)
            for member in _get_union_members(parameter.annotation)
        )
        if parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--files-per-batch", type=int, help="largest batch, in files"
            )
            parser.add_argument(
                "--follow", action="store_true", help="keep running until interrupted"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY and not is_table_input:
            required = parameter.name in get_required_options(job)
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=partial(parse_option, parameter.annotation),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="campusworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _install_stop_handlers() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line, then write or show its result."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    spark = SparkSession.getActiveSession() or build_session(args.job)
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            args.files_per_batch, _install_stop_handlers() if args.follow else None
        )
    result_df = job(spark, **options)
    if args.result_dir:
        write_files(result_df, args.result_dir, args.result_format)
    else:
        result_df.show()
