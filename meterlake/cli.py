"""Run the lake's jobs and queries from a scheduler or a shell."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterlake.plans import (
    compaction,
    database_export,
    fleet,
    gold,
    ingest,
    refresh,
    silver,
    warehouse_load,
)
from meterlake.plans.refresh import LakePaths
from meterlake.queries.catalog import all_queries
from meterlake.runtime import build_session
from meterlake.sources import gold_exports, packed_files
from meterlake.sources.database import Database
from meterlake.sources.warehouse import Warehouse


def _parse_months(text: str) -> range:
    first, _, last = text.partition("-")
    months = range(int(first), int(last or first) + 1)
    if not months or months[0] < 1 or months[-1] > 12:
        raise argparse.ArgumentTypeError(
            "expected a month such as 7, or a range such as 1-8"
        )
    return months


def _read_properties(path: str) -> dict[str, str]:
    lines = (line.strip() for line in Path(path).read_text().splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, _, value in pairs}


_OPTIONS = {
    "--lake": {"required": True, "help": "root of the bronze, silver and gold layers"},
    "--year": {"required": True, "type": int},
    "--source": {"required": True, "help": "folder of the published monthly files"},
    "--months": {
        "type": _parse_months,
        "default": range(1, 13),
        "help": "for example 1-8",
    },
    "--scope": {
        "choices": gold.SCOPES,
        "default": "all",
        "help": "which files gold covers",
    },
    "--max-rows": {
        "type": int,
        "default": compaction.MAX_FILE_ROWS,
        "help": "per file",
    },
    "--files": {"required": True, "help": "folder of the files to take in"},
    "--delivery": {
        "help": "add the files under this name, instead of replacing the year"
    },
    "--repair": {
        "action": "store_true",
        "help": "also salvage the files that lack columns",
    },
    "--warehouse": {"help": "folder for the warehouse tables' data"},
    "--database": {"default": "trips", "help": "name of the warehouse in the catalog"},
    "--rebuild": {
        "action": "store_true",
        "help": "replace the tables instead of appending",
    },
    "--shipment": {
        "type": int,
        "help": "append under this id, once however often it is run",
    },
    "--load": {"help": "append only the files that no export of this name has sent"},
    "--url": {"required": True, "help": "JDBC URL"},
    "--properties": {
        "type": _read_properties,
        "default": {},
        "help": "file of name=value lines",
    },
    "--no-infinity": {
        "action": "store_true",
        "help": "the database cannot store infinities",
    },
    "--once": {
        "action": "store_true",
        "help": "keep the lineage and skip trips already stored",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "data_dir": {"help": "folder of the raw tables"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def _print_failures(failures: Mapping[str, str]) -> None:
    for key, error in failures.items():
        print(f"dead letter: {key}: {error}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the monthly job. Without --warehouse it stops after the gold layer."""
    warehouse = args.warehouse and Warehouse(spark, args.database, args.warehouse)
    lake = LakePaths(spark, args.lake)
    executed_steps = refresh.refresh(
        lake, args.source, args.year, args.months, warehouse, args.scope
    )
    print(f"ran: {', '.join(executed_steps)}")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh silver and gold from bronze, reading only the changed months."""
    lake = LakePaths(spark, args.lake)
    locations = (lake.bronze, lake.silver, lake.gold, lake.dead_letters)
    silver_result, gold_result = refresh.refresh_incrementally(spark, *locations)
    print(
        f"cleansed: {', '.join(map(str, sorted(silver_result.replaced | silver_result.extended)))}"
    )
    print(f"summarised: {', '.join(map(str, sorted(gold_result.scanned)))}")
    _print_failures({**silver_result.failures, **gold_result.failures})


def _rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the values that failed to cast, by column and reason, with an example of each."""
    example = F.min(F.struct("source_key", "row_pos", "raw_value")).alias("example")
    grouped_rejects = (
        LakePaths(spark, args.lake)
        .dead_letters.read_values()
        .groupBy("column_name", "reason")
    )
    reject_counts = grouped_rejects.agg(F.count("*").alias("values"), example)
    reject_counts.orderBy(F.desc("values")).show(100, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the months that are missing from bronze."""
    lake = LakePaths(spark, args.lake)
    report = ingest.ingest_months(
        spark, args.source, lake.bronze, args.year, args.months, lake.dead_letters
    )
    report.orderBy("month").show(truncate=False)


def _cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a year's monthly trips in silver with cleansed data from bronze."""
    lake = LakePaths(spark, args.lake)
    _print_failures(
        silver.cleanse_year(
            spark, lake.bronze, lake.silver, args.year, lake.dead_letters
        )
    )


def _triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a year's fleet trips in silver from a folder of small, heterogeneous files."""
    lake = LakePaths(spark, args.lake)
    files = packed_files.read_folder(spark, args.files)
    report = fleet.triage_files(
        files, lake.silver, args.year, lake.dead_letters, args.delivery
    )
    report.groupBy("status").count().show()
    if args.repair:
        repairs = fleet.repair_files(files, lake.silver, args.year, lake.dead_letters)
        repairs.groupBy("outcome", "fix").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in silver into larger ones."""
    num_folders = compaction.compact_silver(
        spark, LakePaths(spark, args.lake).silver, args.max_rows
    )
    print(f"compacted: {num_folders} folders")


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and export the gold tables from a year of silver data."""
    lake = LakePaths(spark, args.lake)
    _print_failures(
        gold.build_gold(
            spark, lake.silver, lake.gold, args.year, lake.dead_letters, args.scope
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of gold CSV files into the warehouse."""
    if not args.warehouse:
        raise SystemExit("load needs --warehouse")
    if args.shipment is None:
        load_fn = (
            warehouse_load.rebuild_warehouse
            if args.rebuild
            else warehouse_load.append_shipment
        )
    elif args.rebuild:
        raise SystemExit("--shipment appends, so it cannot go with --rebuild")
    else:
        load_fn = warehouse_load.append_shipments_once
    files = gold_exports.read_shipment(spark, args.files, args.shipment or 0)
    report = load_fn(files, Warehouse(spark, args.database, args.warehouse))
    report.groupBy("target_table", "status").sum("row_count").show(truncate=False)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a year's silver trips to a database."""
    lake = LakePaths(spark, args.lake)
    database = Database(
        spark, args.url, args.properties, has_infinity=not args.no_infinity
    )
    append_fn = partial(database_export.append_year, load=args.load)
    export_fn = database_export.export_year_once if args.once else append_fn
    _print_failures(export_fn(lake.silver, args.year, database, lake.dead_letters))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_COMMANDS = {
    "refresh": (
        _refresh,
        "--lake --year --source --months --scope --warehouse --database",
    ),
    "update": (_update, "--lake"),
    "ingest": (_ingest, "--lake --year --source --months"),
    "cleanse": (_cleanse, "--lake --year"),
    "triage": (_triage, "--lake --year --files --delivery --repair"),
    "compact": (_compact, "--lake --max-rows"),
    "gold": (_gold, "--lake --year --scope"),
    "load": (_load, "--files --warehouse --database --rebuild --shipment"),
    "export": (_export, "--lake --year --url --properties --no-infinity --once --load"),
    "rejects": (_rejects, "--lake"),
    "query": (_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    else:
        handler, _ = _COMMANDS[args.command]
        handler(SparkSession.getActiveSession() or build_session(), args)
    return 0
