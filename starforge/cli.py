"""Run any job from the command line: `python -m starforge JOB --source FOLDER ...`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import all_jobs
from starforge.session import HASH_JOIN_OPTIONS, build_session, set_if_unset
from starforge.settings import CPI_FILL_STRATEGIES, DEFAULTS, KEY_TYPES, Settings
from starforge.sinks.jdbc import Database
from starforge.sinks.store import TableStore
from starforge.sources.extracts import build_source
from starforge.warehouse.refresh import load_warehouse_strict
from starforge.warehouse.tables import UNREADABLE_RESPONSES_TABLE

EXIT_REFUSED = 3

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "target": {"help": "folder to store the tables in"},
    "rejects": {"help": "folder to store the rejected rows in"},
    "baseline": {"help": "folder of the earlier warehouse"},
    "table": {"help": "name to store the table under"},
    "database": {"help": "catalog database to declare the tables in"},
    "inbox": {
        "help": "folder whose subfolders receive new Parquet files; default: replay the source"
    },
    "month": {"help": "any day of the month to reload", **_DATE_ARG},
    "hold_out_from": {
        "help": "first day that is predicted, not learned from",
        **_DATE_ARG,
    },
    "fraction": {"help": "share of the orders to choose", "type": float},
    "deliveries": {"help": "parts to merge the extract in", "type": int},
    "places": {"help": "length of each list", "type": int},
    "zones": {"help": "number of zones", "type": int},
    "days": {"help": "days to forecast", "type": int},
    "half_life_weeks": {"help": "age at which a day counts half", "type": float},
    "rows": {"help": "rows to return", "type": int},
}
_SETTINGS: dict[str, dict[str, Any]] = {
    "rate_start": {"help": "first day of the exchange-rate window", **_DATE_ARG},
    "rate_end": {"help": "last day of the exchange-rate window", **_DATE_ARG},
    "delivered_status": {"help": "order status that counts as delivered"},
    "cpi_fill": {
        "help": "where a missing price index comes from",
        "choices": CPI_FILL_STRATEGIES,
    },
    "key_type": {"help": "type of the dimension keys", "choices": KEY_TYPES},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0, or `EXIT_REFUSED` if a strict load was rejected."""
    jobs = all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if not args.source and not args.extract:
        parser.error("give --source, --extract or both")
    job = jobs[args.job]
    spark = SparkSession.getActiveSession() or build_session(f"starforge {args.job}")
    if args.hash_joins:
        set_if_unset(spark, HASH_JOIN_OPTIONS)
    result = job(
        spark,
        **{
            name: _resolve_argument(spark, name, args)
            for name in list(inspect.signature(job).parameters)[1:]
        },
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if "target" in args:
        _show_diagnostics(TableStore(spark, args.target))
    return (
        EXIT_REFUSED
        if job is load_warehouse_strict and not result.first().replaced
        else 0
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starforge", description="Build and use a marketplace warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--hash-joins",
            action="store_true",
            help="faster joins that need 1.5 GB of heap per task",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "source":
        parser.add_argument(
            "--source", help="folder of extracts; reports also take a warehouse folder"
        )
        parser.add_argument(
            "--extract",
            action="append",
            type=_parse_name_path,
            metavar="NAME=PATH",
            help="path of one extract",
        )
    elif parameter.name == "settings":
        for name, option in _SETTINGS.items():
            parser.add_argument(
                _to_cli_flag(name), default=getattr(DEFAULTS, name), **option
            )
    elif parameter.name == "connection":
        parser.add_argument(
            "--jdbc-url",
            help="database to load; default: a trial one inside this process",
        )
        parser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file with user, password and the like",
        )
        parser.add_argument(
            "--jdbc-schema",
            help="schema to load, created if absent; default: the login's own",
        )
        parser.add_argument(
            "--create",
            nargs=2,
            metavar=("SERVER_URL", "NAME"),
            help="create the database if absent",
        )
    else:
        required = parameter.default is parameter.empty or parameter.name == "target"
        option = _OPTIONS[parameter.name]
        parser.add_argument(
            _to_cli_flag(parameter.name),
            required=required,
            default=parameter.default,
            **option,
        )


def _parse_name_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _resolve_argument(spark: SparkSession, name: str, args: argparse.Namespace) -> Any:
    if name == "source" and args.extract:
        return build_source(spark, dict(args.extract), args.source)
    if name == "settings":
        return Settings(**{setting: getattr(args, setting) for setting in _SETTINGS})
    if name == "connection":
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        if args.create:
            Database(spark, args.create[0], properties).create_database(args.create[1])
        return (
            Database(spark, args.jdbc_url, properties, schema=args.jdbc_schema)
            if args.jdbc_url
            else None
        )
    return getattr(args, name)


def _show_diagnostics(store: TableStore) -> None:
    """Print the diagnostic tables: unparseable exchange-rate responses and model quality metrics."""
    for name in store.tables:
        if name == UNREADABLE_RESPONSES_TABLE or name.endswith("_quality"):
            print(name)
            store.read(name).show(truncate=60)
