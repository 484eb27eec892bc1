"""Command-line interface with one subcommand per job, exposing the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from hallscope import plans, streaming
from hallscope.functions.dates import Period
from hallscope.session import build_session
from hallscope.sources.database import read_database
from hallscope.sources.drop_folder import DropFolder
from hallscope.sources.floor_plans import read_floor_plans
from hallscope.sources.lists import LIST_COLUMNS, read_list
from hallscope.sources.model_specs import read_spec_file
from hallscope.sources.pages import read_saved_pages
from hallscope.sources.tables import Tables

JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

# Jobs that write to a store need its full contents, so they do not support the --hall filter.
_STORE_WRITER_MODULES = (
    "hallscope.plans.bootstrap",
    "hallscope.plans.collection.second_source.second_source_load",
    "hallscope.plans.daily",
    "hallscope.plans.loading",
    "hallscope.streaming",
)
_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# Tables that can be read directly from raw source files.
_FILE_BACKED_INPUTS = {
    "area_maps": ("a folder of JSON floor plans", read_floor_plans),
    "model_specs": ("a JSON file of figures by model name", read_spec_file),
    "saved_pages": ("HTML files in a folder per prefecture", read_saved_pages),
    "drop_files": (
        "a folder of daily CSV files",
        lambda spark, folder: DropFolder(spark, folder).read(),
    ),
    **{
        table: ("a CSV list with a header", partial(read_list, table=table))
        for table in LIST_COLUMNS
    },
}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is DataFrame:
        return
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type is Period:
        kwargs = {"type": date.fromisoformat, "nargs": 2, "metavar": ("START", "END")}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": _TYPE_PARSERS.get(param_type, param_type)}
    default = date.today() if param.name == "run_date" else param.default
    parser.add_argument(
        _to_cli_flag(param.name), default=default, help="default: %(default)s", **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="hallscope", description="Load and analyse slot-machine results."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            nargs="+",
            default=[],
            metavar="FOLDER",
            help="folders of input tables",
        )
        subparser.add_argument(
            "--database",
            metavar="FILE",
            help="a SQLite file to read the store's four tables from",
        )
        for table, (source_format, _) in _FILE_BACKED_INPUTS.items():
            subparser.add_argument(
                _to_cli_flag(table),
                metavar="PATH",
                help=f"read the table {table} from {source_format}",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result here as Parquet instead of showing it",
        )
        if not f"{job.__module__}.{name}".startswith(_STORE_WRITER_MODULES):
            subparser.add_argument(
                "--hall",
                metavar="TEXT",
                help="only the first hall whose name contains this",
            )
        for param in _get_job_options(job):
            _add_option(subparser, param)
    return parser


def _resolve_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    table_dfs = read_database(spark, args.database) if args.database else {}
    for table, (_, reader) in _FILE_BACKED_INPUTS.items():
        if path := getattr(args, table):
            table_dfs[table] = reader(spark, path)
    tables = Tables(spark, *args.data, **table_dfs)
    return tables.of_hall(args.hall) if getattr(args, "hall", None) else tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, and show or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not (args.data or args.database or getattr(args, "lists_dir", None)):
        parser.error("name the input with --data or --database")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark, job = build_session(), JOBS[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_job_options(job)
        if param.name in args
    }
    if job_kwargs.get("period"):
        job_kwargs["period"] = Period.of(*job_kwargs["period"])
    result_df = job(spark, _resolve_tables(spark, args), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
