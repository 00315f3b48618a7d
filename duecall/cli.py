"""Command-line interface with one subcommand per job and an option per job parameter."""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from duecall import models, plans, streaming
from duecall.operators.csv_contacts import ColumnMap
from duecall.rules import Rules
from duecall.session import build_session
from duecall.sources.database import Database
from duecall.sources.schemas import SCHEMAS
from duecall.sources.tables import TableSource, resolve_table_sources
from duecall.streaming.runner import Pace

Job = Callable[..., DataFrame]

_DATABASE_SCHEME = "db:"
_CONVERTERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    ColumnMap: lambda text: ColumnMap(**json.loads(text)),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the job packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(pkgutil.resolve_name(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run the job that ``argv`` selects from ``offered``, then save or show its result."""
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    args = _build_parser(offered or discover_jobs()).parse_args(argv)
    parameter_names = list(inspect.signature(args.job).parameters)[1:]
    job_kwargs = {name: _resolve_argument(name, args) for name in parameter_names}
    result = args.job(build_session(args.master), **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show)


def _build_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "duecall", description="Call lists for debt collection."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to new Parquet files"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    flag = "--" + parameter.name.replace("_", "-")
    match parameter.name:
        case "source":
            add(
                flag,
                help="folder of <table>.parquet, or db:PREFIX for the database at PREFIX_URL",
            )
            add(
                "--table",
                action="append",
                default=[],
                help="NAME=PATH or NAME=db:PREFIX",
            )
        case "rules":
            add(
                "--as-of",
                type=datetime.fromisoformat,
                help="time of the run (default: now)",
            )
            add(
                flag,
                type=Path,
                metavar="FILE",
                help="JSON object of the rules to change",
            )
        case "output_dir":
            add(flag, required=True, help="folder for the job's files and tables")
        case "dialer" | "resend_dialer":
            required = parameter.default is parameter.empty
            add(
                flag,
                required=required,
                metavar="MODULE:NAME",
                help="an importable Dialer",
            )
        case "database":
            add(
                flag,
                required=True,
                help="PREFIX of its variables, or MODULE:NAME of a Database",
            )
        case "pace":
            add("--every", help='keep running at this interval, such as "1 minute"')
            add("--files-per-batch", type=int, default=Pace.files_per_batch)
        case _ if parameter.annotation is bool:
            add(flag, action=argparse.BooleanOptionalAction, default=parameter.default)
        case _ if parameter.annotation == Sequence[str]:
            add(flag, nargs="+", default=parameter.default)
        case _:
            value_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else "default: %(default)s"
            )
            converter = _CONVERTERS[value_type]
            add(
                flag,
                type=converter,
                default=parameter.default,
                required=required,
                help=help_text,
            )


def _resolve_argument(name: str, args: argparse.Namespace) -> object:
    match name:
        case "source":
            table_overrides = dict(table.split("=", 1) for table in args.table)
            if unknown := sorted(table_overrides.keys() - SCHEMAS.keys()):
                raise SystemExit(f"Unknown tables: {unknown}")
            defaults = (
                resolve_table_sources(_origin(args.source)) if args.source else {}
            )
            return defaults | {
                table: _origin(location) for table, location in table_overrides.items()
            }
        case "rules":
            config = json.loads(args.rules.read_text()) if args.rules else {}
            rule_overrides = {
                k: tuple(v) if isinstance(v, list) else v for k, v in config.items()
            }
            return Rules(as_of=args.as_of or datetime.now(), **rule_overrides)
        case "dialer" | "resend_dialer" if getattr(args, name):
            return pkgutil.resolve_name(getattr(args, name))
        case "database":
            return _resolve_database(args.database)
        case "pace":
            return Pace(args.files_per_batch, args.every)
    return getattr(args, name)


def _origin(location: str) -> TableSource:
    if location.startswith(_DATABASE_SCHEME):
        return _resolve_database(location.removeprefix(_DATABASE_SCHEME))
    return location


def _resolve_database(name: str) -> Database:
    return (
        pkgutil.resolve_name(name) if ":" in name else Database.from_environment(name)
    )
