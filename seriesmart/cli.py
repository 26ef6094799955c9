"""Command-line interface for the warehouse jobs and queries. Scheduling is up to the caller."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmart import queries, settings
from seriesmart.functions.numbers import NUMBER_PARSERS
from seriesmart.layout import MartLayout
from seriesmart.operators.catalog import (
    EDITABLE_COLUMNS,
    PLACEHOLDER_URL_TEMPLATE,
    get_requested_changes,
)
from seriesmart.plans import catalog, gold, ingest, layers, refine, runs
from seriesmart.plans.run_log import run_stage
from seriesmart.queries.shared import read_landed_responses
from seriesmart.schemas import (
    CATALOG,
    DECIMAL_MARKS,
    EXPORTS,
    FEED,
    LAYER_TABLES,
    ONBOARDED_SERIES,
    QUARANTINE_TABLES,
    REQUESTS,
    RESPONSES,
    SILVER,
    PENDING_ROWS,
)
from seriesmart.sources.database import Database
from seriesmart.sources.snapshot import read_snapshot, snapshot_path
from seriesmart.sources.transports import http_transport
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import alerts, bronze, cards, overdue, refresh, volume

# Streaming jobs that only need landing directories, each with the specs of its input tables.
_SIMPLE_STREAM_JOBS = {
    "alerts": (alerts.alert_on_loads, SILVER),
    "bronze": (bronze.upsert_from_feed, FEED),
    "cards": (cards.update_cards, FEED),
    "overdue": (overdue.watch_requests, REQUESTS, RESPONSES),
    "volume": (volume.watch_volume, FEED),
}

# All tables that receive incremental writes.
_COMPACTABLE_TABLES = (
    *LAYER_TABLES,
    *QUARANTINE_TABLES,
    DECIMAL_MARKS,
    ONBOARDED_SERIES,
    PENDING_ROWS,
    alerts.LATEST_POINTS,
    cards.CARDS,
    overdue.OVERDUE,
    overdue.TRAFFIC_LEDGER,
    volume.FEED_HOURS,
    volume.ARRIVALS_LEDGER,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(__package__).getOrCreate()
    args.handler(_open_warehouse(spark, args) if "root" in args else spark, args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries (the public functions of the query modules), keyed by name."""
    registry = {}
    for _, name, _ in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not name.endswith(("_sql", ".shared")):
            members = vars(import_module(name)).items()
            registry |= {
                key: obj
                for key, obj in members
                if getattr(obj, "__module__", "") == name
            }
    return {name: query for name, query in registry.items() if not name.startswith("_")}


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the layers, the default series and the SQL views."""
    if args.snapshot:
        warehouse = Warehouse.from_snapshot(
            warehouse.spark, warehouse.root, args.snapshot
        )
    layers.initialize_warehouse(warehouse, args.at, args.sql_prefix, args.url_template)
    layers.publish_views(warehouse, args.sql_prefix)


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest, refine, rebuild the mart and raise alerts."""
    source = _build_response_source(warehouse, args)
    number_parser = NUMBER_PARSERS[args.decimal]
    runs.run_daily(
        warehouse, source, args.at, args.lookback_days, number_parser, args.by_year
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill all series without raising alerts."""
    source = _build_response_source(warehouse, args)
    runs.run_backfill(
        warehouse, source, args.at, args.start, NUMBER_PARSERS[args.decimal]
    )


def _onboard(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the series that have no history yet."""
    source = _build_response_source(warehouse, args)
    runs.run_onboarding(
        warehouse, source, args.at, args.start, NUMBER_PARSERS[args.decimal]
    )


def _catchup(warehouse: Warehouse, args: Namespace) -> None:
    """Load each series from its checkpoint, raise alerts and advance the checkpoints."""
    transport = http_transport(tasks=args.http_tasks)
    runs.run_catchup(warehouse, transport, args.at, NUMBER_PARSERS[args.decimal])


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Run only the ingest stage, on landed requests and responses."""
    responses_df = read_landed_responses(warehouse.spark, args.folder)
    run_stage(
        warehouse, "ingest", partial(ingest.ingest, warehouse, responses_df, args.at)
    )


def _refine(warehouse: Warehouse, args: Namespace) -> None:
    """Run only the refine stage."""
    stage = partial(refine.refine, warehouse, args.at, NUMBER_PARSERS[args.decimal])
    run_stage(warehouse, "refine", stage)


def _mart(warehouse: Warehouse, args: Namespace) -> None:
    """Run only the mart stage."""
    run_stage(warehouse, "mart", partial(gold.rebuild_mart, warehouse, args.at))


def _alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Run only the alert stage."""
    run_stage(
        warehouse,
        "alerts",
        partial(gold.alert_on_mart, warehouse, args.at, args.threshold),
    )


def _revise(warehouse: Warehouse, args: Namespace) -> None:
    """Propagate revised values and renames from bronze to silver."""
    changes_df = refine.revise(warehouse, args.at, NUMBER_PARSERS[args.decimal])
    changes_df.groupBy("change_kind").count().show()


def _register(warehouse: Warehouse, args: Namespace) -> None:
    """Add the series listed in export files to the catalog."""
    exports_df = read_snapshot(warehouse.spark, args.folder, EXPORTS)
    print(f"{catalog.register(warehouse, exports_df, args.at)} series added")


def _update(warehouse: Warehouse, args: Namespace) -> None:
    """Activate or deactivate series, or update their name, source URL or unit."""
    fields = {name: lit(getattr(args, name)) for name in EDITABLE_COLUMNS}
    changes_df = _series_ids_from_args(warehouse, args).withColumns(fields)
    print(
        f"{catalog.update_catalog_series(warehouse, changes_df, args.at)} series changed"
    )


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Apply active flags and corrections from export files to existing catalog series."""
    changes_df = get_requested_changes(
        read_snapshot(warehouse.spark, args.folder, EXPORTS)
    )
    print(
        f"{catalog.update_catalog_series(warehouse, changes_df, args.at)} series changed"
    )


def _decimal(warehouse: Warehouse, args: Namespace) -> None:
    """Override the decimal separator of the given series and reparse their rows."""
    changes_df = refine.set_decimal_mark(
        warehouse, _series_ids_from_args(warehouse, args), args.mark, args.at
    )
    print(f"{changes_df.count()} silver rows put right")


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Detect dot-decimal series, override their separator and reparse their rows."""
    print(
        f"{refine.repair_dot_decimal_series(warehouse, args.at).count()} silver rows put right"
    )


def _measure(warehouse: Warehouse, args: Namespace) -> None:
    """Add a series to the mart and its views, including its full history."""
    sums, fills = (
        {name: args.column} if name else {} for name in (args.sum_as, args.fill_as)
    )
    extra_layout = MartLayout({args.column: args.series_id}, sums, fills)
    layers.add_measures(warehouse, extra_layout, args.at, args.sql_prefix)


def _delete(warehouse: Warehouse, args: Namespace) -> None:
    """Delete series from the catalog, bronze and silver."""
    series_df = warehouse.read(CATALOG).filter(col("series_id").isin(args.ids))
    catalog.delete_series(warehouse, series_df)


def _deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Sync the mart, its views and the events to a database over JDBC."""
    database = Database(warehouse.spark, args.jdbc_url)
    gold.sync_gold_tables(warehouse, database)
    gold.sync_views(warehouse, database)


def _compact(warehouse: Warehouse, _args: Namespace) -> None:
    """Compact the tables and print the directories that are no longer needed."""
    for table in map(warehouse.table, _COMPACTABLE_TABLES):
        if len(table.versions()) > 1:
            table.compact()
        for folder in table.unused_folders():
            print(folder)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the files that have landed since a streaming job last ran."""
    landing_path = partial(snapshot_path, args.folder)
    if args.job == "refresh":
        requests_df = read_snapshot(warehouse.spark, args.folder, REQUESTS)
        job = partial(refresh.refresh_layers, read_number=NUMBER_PARSERS[args.decimal])
        job(warehouse, landing_path(RESPONSES), requests_df, args.at)
    else:
        job, *specs = _SIMPLE_STREAM_JOBS[args.job]
        job(warehouse, *map(landing_path, specs))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a snapshot and show or save the result."""
    result_df = discover_queries()[args.name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, failing fast so a mistyped root isn't treated as an empty warehouse."""
    warehouse = Warehouse(spark, args.root)
    if args.handler is not _init and not warehouse.table(CATALOG).exists():
        raise SystemExit(f"there is no store at {warehouse.root}; run init first")
    return warehouse


def _series_ids_from_args(warehouse: Warehouse, args: Namespace) -> DataFrame:
    ids = lit(sorted(set(args.ids))).cast("array<long>")
    return warehouse.spark.tvf.explode(ids).toDF("series_id")


def _build_response_source(
    warehouse: Warehouse, args: Namespace
) -> runs.ResponseSource:
    if args.landed:
        return read_landed_responses(warehouse.spark, args.landed)
    return http_transport(tasks=args.http_tasks)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    arguments = {
        "root": {"help": "the warehouse's root folder"},
        "folder": {
            "help": "a folder with a <table>.parquet file or directory per input table"
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "job": {"choices": ["refresh", *_SIMPLE_STREAM_JOBS]},
        "ids": {"type": int, "nargs": "+"},
        "series_id": {"type": int},
        "column": {"help": "the name of the new measure"},
        "mark": {"choices": NUMBER_PARSERS},
        "jdbc_url": {},
        "--active": {
            "action": BooleanOptionalAction,
            "help": "whether the series are fetched",
        },
        "--at": {
            "type": _instant,
            "default": datetime.now(UTC).replace(microsecond=0),
            "help": "the run time, in UTC unless it names a zone; repeat it to resume a run",
        },
        "--by-year": {
            "action": "store_true",
            "help": "make one call per series and calendar year",
        },
        "--decimal": {
            "choices": NUMBER_PARSERS,
            "default": "comma",
            "help": "the decimal mark of the series that have none of their own",
        },
        "--fill-as": {
            "help": "also carry it forward in the filled view, under this name"
        },
        "--http-tasks": {
            "type": int,
            "help": "how many tasks call the service at a time",
        },
        "--landed": {
            "help": "take requests and responses from this folder instead of fetching"
        },
        "--lookback-days": {"type": int, "default": settings.LOOKBACK_DAYS},
        "--output": {"help": "a new folder for the result, as Parquet"},
        "--series-name": {},
        "--snapshot": {"help": "start from the tables in this folder"},
        "--source-url": {},
        "--sql-prefix": {
            "default": "",
            "help": "put before the names of the SQL namespaces",
        },
        "--start": {"type": date.fromisoformat, "default": settings.HISTORY_START},
        "--sum-as": {"help": "also keep its 12-row sum, under this name"},
        "--threshold": {"type": Decimal, "default": settings.SPIKE_THRESHOLD},
        "--unit": {},
        "--url-template": {
            "default": PLACEHOLDER_URL_TEMPLATE,
            "help": "default: %(default)s",
        },
    }
    fetch_args = "root --at --decimal --http-tasks"
    commands = {
        _init: "root --at --snapshot --sql-prefix --url-template",
        _daily: f"{fetch_args} --landed --lookback-days --by-year",
        _backfill: f"{fetch_args} --landed --start",
        _onboard: f"{fetch_args} --landed --start",
        _catchup: fetch_args,
        _ingest: "root folder --at",
        _refine: "root --at --decimal",
        _mart: "root --at",
        _alerts: "root --at --threshold",
        _revise: "root --at --decimal",
        _register: "root folder --at",
        _update: "root ids --at --active --series-name --source-url --unit",
        _correct: "root folder --at",
        _decimal: "root mark ids --at",
        _repair: "root --at",
        _measure: "root column series_id --at --sum-as --fill-as --sql-prefix",
        _delete: "root ids",
        _deliver: "root jdbc_url",
        _compact: "root",
        _stream: "job root folder --at --decimal",
        _query: "name folder --output",
    }
    parser = ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arguments[name])
    return parser
