"""Command-line interface: ``python -m tablemates <job> <input folder> [options]``.

Each job's options are generated from the keyword parameters of its function.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from tablemates.jobs import load_jobs
from tablemates.session import CHECK_SCHEMAS, build_session, session_settings
from tablemates.sources.output import OutputFolder
from tablemates.streaming.runner import MicroBatchConfig


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job. Its result is printed and, with ``--output-dir``, stored there as the table ``result``."""
    jobs = jobs or load_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    spark = build_session(f"tablemates {options['job']}")
    options["pace"] = MicroBatchConfig(**_select_options(MicroBatchConfig, options))
    with session_settings(spark, {CHECK_SCHEMAS: str(options["check_schemas"])}):
        result = job(spark, **_select_options(job, options))
    if options["output_dir"] and options["save_result"]:
        result = (
            OutputFolder(spark, options["output_dir"], options["job"])
            .publish(result=result)
            .read("result")
        )
    result.show(options["show"], truncate=60)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tablemates", description="Analytics for event communities, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (jobs or load_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="the folder that takes the job's tables"
        )
        subparser.add_argument(
            "--save-result",
            default=True,
            help="store the result there too",
            **_argument_kwargs(bool),
        )
        subparser.add_argument(
            "--check-schemas",
            default=True,
            help="stop on a missing column",
            **_argument_kwargs(bool),
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        kind = parameter.annotation
        kind = get_args(kind)[0] if isinstance(kind, UnionType) else kind
        if kind is MicroBatchConfig:
            _add_options(parser, MicroBatchConfig)
        elif name not in ("spark", "data_dir", "output_dir"):
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argument_kwargs(kind),
            )


def _argument_kwargs(kind: type) -> dict:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(kind) is Sequence:
        return {"nargs": "*", "type": get_args(kind)[0]}
    return {"type": kind}


def _select_options(function: Callable, options: dict) -> dict:
    return {
        name: options[name]
        for name in inspect.signature(function).parameters
        if name in options
    }
