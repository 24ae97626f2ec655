"""Command-line interface. Each command runs as one Spark application, suitable for a scheduler."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.changes.erasure import erase_customers
from tillhouse.changes.incremental import apply_change_feeds
from tillhouse.changes.snapshots import diff_snapshots
from tillhouse.plans.adhoc import run_sql
from tillhouse.plans.gold import build_gold
from tillhouse.plans.ingest import load_bronze, load_setup
from tillhouse.plans.publish import publish
from tillhouse.plans.refresh import refresh
from tillhouse.plans.silver import build_silver
from tillhouse.session import get_session
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.lake import InputTables, Lake, read_parquet
from tillhouse.streaming.jobs import STREAM_JOBS, start_stream

# argparse settings for each command parameter. Parameters without a default are required options.
_OPTIONS: dict[str, dict[str, Any]] = {
    "raw_folder": {"help": "folder of <table>.csv exports"},
    "lake_root": {"help": "root folder of the lake"},
    "data_dir": {"help": "lake root, or folder of a Parquet export"},
    "old_dir": {"help": "earlier lake root or Parquet export"},
    "new_dir": {"help": "later lake root or Parquet export"},
    "warehouse": {
        "help": "catalog[:<prefix>[@<folder>]] or bigquery:<project>/<staging bucket>"
    },
    "layer": {"help": "setup, bronze, silver or gold"},
    "layers": {"nargs": "+", "help": "layers whose tables the statement may name"},
    "table": {"help": "name of a table"},
    "run_date": {"type": date.fromisoformat, "help": "yyyy-MM-dd; today by default"},
    "exported_at": {
        "type": datetime.fromisoformat,
        "help": "when the export was taken, in UTC",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "yyyy-MM-dd; the first day that is retained",
    },
    "first_open_day": {
        "type": date.fromisoformat,
        "help": "leave this and later days alone",
    },
    "target_bytes": {"type": int, "help": "size of a compacted file"},
    "run_id": {"help": "name of the run; give it again to resume"},
    "sort": {
        "action": argparse.BooleanOptionalAction,
        "help": "sort each file by order",
    },
    "by_year": {
        "action": "store_true",
        "help": "leave earlier years out of last month's top ten",
    },
    "statement": {"help": "Spark SQL"},
    "folder": {"help": "new folder to write to"},
    "order_changes": {"help": "Parquet files of order changes"},
    "line_changes": {"help": "Parquet files of order line changes"},
    "name": {"help": "a query; see the command `list`"},
    "parameters": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "the query's own parameters",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "folders": {"nargs": "+", "help": "folders to watch"},
    "every": {"help": "such as '1 minute'; by default, stop when nothing new is left"},
}


def export_table(
    spark: SparkSession, lake_root: str, layer: str, table: str, folder: str
) -> None:
    """Export a lake table as headerless CSV files."""
    export_csv(Lake(spark, lake_root).read(layer, table), folder)


def list_unused(spark: SparkSession, lake_root: str) -> None:
    """List a lake's obsolete and orphaned folders, which can be deleted while no job is running."""
    for folder in Lake(spark, lake_root).staging.leftovers():
        print(folder)


def merge_feeds(
    spark: SparkSession,
    lake_root: str,
    order_changes: str,
    line_changes: str,
    run_date: date | None = None,
    warehouse: str | None = None,
) -> None:
    """Apply CDC feeds to every layer and the warehouse, recording changes in the audit layer."""
    feed_dfs = [read_parquet(spark, path) for path in (order_changes, line_changes)]
    apply_change_feeds(Lake(spark, lake_root), *feed_dfs, run_date, warehouse)


def compare(
    spark: SparkSession, old_dir: str, new_dir: str, table: str = "order"
) -> DataFrame:
    """List the ids that were added, removed or changed between two exports of a table."""
    old_df, new_df = [
        InputTables(spark, folder)[table] for folder in (old_dir, new_dir)
    ]
    return diff_snapshots(old_df, new_df, old_df.columns[0])


def run_stream(
    spark: SparkSession,
    job: str,
    folders: Sequence[str],
    lake_root: str,
    every: str | None = None,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_stream(spark, job, folders, lake_root, every).awaitTermination()


def run_query(
    spark: SparkSession, name: str, data_dir: str, parameters: Sequence[str] = ()
) -> DataFrame:
    """Run a report, check or model by name."""
    query = discover_queries().get(name)
    if query is None:
        raise ValueError(f"unknown query: {name}")
    declared_params = inspect.signature(query).parameters
    kwargs = {}
    for parameter in parameters:
        key, _, raw_value = parameter.partition("=")
        if key not in declared_params:
            raise ValueError(f"{name} has no parameter {key}")
        kwargs[key] = _parse_param(declared_params[key].annotation, raw_value)
    return query(spark, data_dir, **kwargs)


_COMMANDS: dict[str, Callable[..., Any]] = {
    "setup": load_setup,
    "bronze": load_bronze,
    "silver": build_silver,
    "gold": build_gold,
    "publish": publish,
    "refresh": refresh,
    "sql": run_sql,
    "export": export_table,
    "unused": list_unused,
    "compact": compact_table,
    "erase": erase_customers,
    "merge": merge_feeds,
    "compare": compare,
    "stream": run_stream,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output", None)
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = _COMMANDS[command](get_session(f"tillhouse {command}"), **args)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        _print_rows(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
        )
        signature = inspect.signature(handler)
        for parameter in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output", help="new Parquet folder; by default, print as CSV"
            )
    return parser


def _get_docstring_summary(func: Callable[..., Any]) -> str:
    return (inspect.getdoc(func) or "").partition("\n")[0]


def _print_rows(df: DataFrame) -> None:
    """Print all rows as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _parse_param(annotation: str, raw_value: str) -> object:
    """Parse a parameter value as its annotated type. Sequences are comma-separated."""
    type_name = annotation.partition(" | ")[0]
    if type_name.startswith("Sequence["):
        return [
            _parse_param(type_name.removeprefix("Sequence[")[:-1], item)
            for item in raw_value.split(",")
        ]
    parsers = {"date": date.fromisoformat, "datetime": datetime.fromisoformat}
    return (parsers | {"int": int, "float": float}).get(type_name, str)(raw_value)
