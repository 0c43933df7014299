"""Run a batch or streaming job. A job's keyword arguments are its CLI options; see JOB --help."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from reelwright.functions.dates import SITE_TIMEZONE
from reelwright.jobs import BATCH_JOBS, STREAMING_JOBS
from reelwright.plans.text.corpus import load_lexicon
from reelwright.session import build_session
from reelwright.sources.inputs import (
    CatalogTables,
    DocumentStore,
    Files,
    MixedSources,
    TableReader,
)
from reelwright.sources.jdbc import Database
from reelwright.sources.warehouse import Warehouse
from reelwright.sources.workspace import clean_up_scratch
from reelwright.streaming.inbox import Inbox

# Job parameters that are populated from the shared CLI options.
_RESOURCE_PARAMETERS = ("warehouse", "serving", "database", "lexicon", "stop_word_file")
_FILE_FORMATS = ("csv", "json", "orc", "parquet", "text")
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a dedicated Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    app_name = f"reelwright {args.job.__name__}"
    with build_session(app_name, dict(args.conf), hive=args.hive) as spark:
        try:
            run(spark, args)
        finally:
            clean_up_scratch(spark)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate CLI arguments; ``job`` holds the selected job function."""
    parser = argparse.ArgumentParser(prog="reelwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_shared_options(subparser, is_stream=job in STREAMING_JOBS)
        for parameter in _get_keyword_parameters(job):
            if parameter.name not in _RESOURCE_PARAMETERS:
                _add_job_option(subparser, parameter)
    args = parser.parse_args(argv)
    required = [
        p.name for p in _get_keyword_parameters(args.job) if p.default is p.empty
    ]
    if "database" in required and not args.database:
        parser.error(f"{args.job.__name__} needs --database")
    reads_tables = args.job in BATCH_JOBS or "lexicon" in required
    if reads_tables and not (args.source or args.table_source):
        parser.error(f"{args.job.__name__} needs --source or --table-source")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. For batch jobs, show the result and optionally write it to a table."""
    warehouse = Warehouse(spark, args.warehouse, args.warehouse_name)
    param_values = {**vars(args), "warehouse": warehouse}
    param_names = [parameter.name for parameter in _get_keyword_parameters(args.job)]
    if args.job in STREAMING_JOBS:
        if "lexicon" in param_names:
            param_values["lexicon"] = load_lexicon(spark, _source(spark, args))
        landing_zone = Inbox(args.inbox, warehouse, args.format, interval=args.interval)
        args.job(
            landing_zone, **{name: param_values[name] for name in param_names}
        ).awaitTermination()
        return

    if args.database:
        param_values["database"] = Database(
            spark, args.database, args.database_settings
        )
    param_values["serving"] = param_values["database"] or warehouse
    options = {name: param_values[name] for name in param_names}
    result = args.job(spark, _source(spark, args), **options)
    if args.output:
        result = param_values["serving"].replace(args.output, result)
    result.show(args.show)


def _source(spark: SparkSession, args: argparse.Namespace) -> MixedSources:
    sources = dict(args.table_source)
    table_names = dict(args.table_name)
    settings = {table: _read_settings(path) for table, path in args.table_settings}
    if args.stop_word_file:
        folder, _, filename = args.stop_word_file.rpartition("/")
        sources["stop_words"], table_names["stop_words"] = (
            f"text:{folder or '.'}",
            f"./{filename}",
        )

    def resolve_reader(table: str | None) -> TableReader | None:
        source = sources.get(table, args.source)
        table_settings = settings.get(table, args.source_settings)
        return source and _build_reader(spark, source, table_settings, args.format)

    overridden_tables = {*sources, *table_names, *settings}
    overrides = {
        table: (resolve_reader(table), table_names.get(table, table))
        for table in overridden_tables
    }
    return MixedSources(overrides, default=resolve_reader(None))


def _build_reader(
    spark: SparkSession, source: str, settings: dict[str, str], default_format: str
) -> TableReader:
    scheme, _, location = source.partition(":")
    if scheme == "jdbc":
        return Database(spark, source, settings)
    if scheme == "catalog":
        return CatalogTables(spark, location)
    if scheme == "connector":
        return DocumentStore(spark, location, settings)
    return (
        Files(spark, location, scheme)
        if scheme in _FILE_FORMATS
        else Files(spark, source, default_format)
    )


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_shared_options(parser: argparse.ArgumentParser, is_stream: bool) -> None:
    add = parser.add_argument_group("options of all jobs").add_argument
    settings = {"type": _read_settings, "default": {}, "metavar": "FILE"}
    source_help = "a folder of tables, FORMAT:FOLDER, a JDBC URL, catalog:DATABASE or connector:FORMAT"
    per_table = {"action": "append", "default": [], "type": _setting}
    add("--source", help=source_help)
    add(
        "--source-settings",
        **settings,
        help="JSON with the source's connection settings",
    )
    add(
        "--table-source",
        **per_table,
        metavar="TABLE=SOURCE",
        help="a table's own source",
    )
    add(
        "--table-name",
        **per_table,
        metavar="TABLE=NAME",
        help="the name that a table has there",
    )
    add(
        "--table-settings",
        **per_table,
        metavar="TABLE=FILE",
        help="the settings of that source",
    )
    add(
        "--stop-word-file",
        metavar="FILE",
        help="one stop word per line, instead of their table",
    )
    add(
        "--hive",
        action="store_true",
        help="use the Hive metastore as a persistent catalog",
    )
    add(
        "--format",
        default="parquet",
        help="the format of input files (default: parquet)",
    )
    add(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where tables and progress are kept",
    )
    add(
        "--warehouse-name",
        default="reelwright",
        metavar="NAME",
        help="its database for SQL",
    )
    add(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    if is_stream:
        add(
            "--inbox",
            required=True,
            metavar="FOLDER",
            help="has a subfolder per arriving table",
        )
        add(
            "--interval",
            help="such as '1 minute'; without it, work off what has arrived and end",
        )
    else:
        add(
            "--database",
            metavar="URL",
            help="publish over JDBC instead of to the warehouse",
        )
        add(
            "--database-settings", **settings, help="JSON with that database's settings"
        )
        add(
            "--output",
            metavar="TABLE",
            help="also publish the job's result under this name",
        )
        add(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    default = parameter.default
    if parameter.name == "run_date":
        default = datetime.now(SITE_TIMEZONE).date()
    kwargs = {"default": default, "help": "default: %(default)s"}
    if default is parameter.empty:
        kwargs = {"required": True}
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    kwargs |= (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _read_settings(path: str) -> dict[str, str]:
    """Read connection settings from a JSON file, which keeps passwords off the command line."""
    return {
        key: str(value) for key, value in json.loads(Path(path).read_text()).items()
    }
