"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from orderloom.analysis import queries as analysis
from orderloom.errors import OrderloomError
from orderloom.ingest import queries as ingest
from orderloom.models import queries as models
from orderloom.plans import loads
from orderloom.reports import queries as reports
from orderloom.session import build_session
from orderloom.sources import queries as sources
from orderloom.streaming import queries as streaming
from orderloom.warehouse import queries as warehouse

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            sources,
            ingest,
            analysis,
            warehouse,
            reports,
            models,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _resolve_type_hints(function_or_class: Callable) -> dict[str, type]:
    """Return type hints by name, unwrapping `X | None` to `X`."""
    return {
        name: (get_args(hint) or [hint])[0]
        for name, hint in get_type_hints(function_or_class).items()
    }


def _get_job_parameters(job: Job) -> list[tuple[str, type, Any]]:
    """Return (name, type, default) for each job parameter after the SparkSession."""
    types, (_, *parameters) = (
        _resolve_type_hints(job),
        inspect.signature(job).parameters.values(),
    )
    return [
        (parameter.name, types[parameter.name], parameter.default)
        for parameter in parameters
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: Any
) -> None:
    """Add a CLI option. Omitted options are left out of the parsed arguments so the job's own default applies."""
    required = default is inspect.Parameter.empty
    type_kwargs = (
        {"action": "store_true"}
        if param_type is bool
        else {"type": datetime.fromisoformat if param_type is datetime else param_type}
    )
    help_text = None if required or default is None else f"default: {default!r}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=help_text,
        **type_kwargs,
    )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Run a job on Spark and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        for name, param_type, default in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field, field_type in _resolve_type_hints(param_type).items():
                    _add_option(
                        subparser, field, field_type, getattr(default, field, None)
                    )
            else:
                _add_option(subparser, name, param_type, default)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    arguments = {}
    for name, param_type, default in _get_job_parameters(job):
        if not dataclasses.is_dataclass(param_type):
            arguments[name] = options.get(name, default)
        elif overrides := {
            field: options[field]
            for field in _resolve_type_hints(param_type)
            if field in options
        }:
            arguments[name] = dataclasses.replace(default or param_type(), **overrides)
    return arguments


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job from `offered`, which defaults to `discover_jobs()`."""
    offered = offered or discover_jobs()
    options = _build_parser(offered).parse_args(argv)
    job = offered[options.job]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        result_df = job(
            build_session(f"orderloom {options.job}"),
            **_build_job_arguments(job, vars(options)),
        )
    except (OrderloomError, AnalysisException) as error:
        print(f"orderloom {options.job}: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)
    return 0
