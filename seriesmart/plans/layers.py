"""Initialize warehouse layers, register SQL tables and views, and add measures to the mart."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql.functions import lit

from seriesmart.layout import MartLayout
from seriesmart.operators.catalog import PLACEHOLDER_URL_TEMPLATE, build_default_series
from seriesmart.plans.catalog import add_series
from seriesmart.plans.gold import rebuild_mart
from seriesmart.schemas import (
    CATALOG,
    LAYER_TABLES,
    MART,
    MART_LAYOUT,
    SILVER,
    TableSpec,
)
from seriesmart.session import run_concurrently
from seriesmart.settings import FORWARD_FILL_ROWS
from seriesmart.sources.warehouse import Warehouse


def initialize_warehouse(
    warehouse: Warehouse,
    now: datetime,
    prefix: str = "",
    url_template: str = PLACEHOLDER_URL_TEMPLATE,
) -> None:
    """Create the four layers, their seven tables and the mart's catalog entries, if missing.

    New tables are seeded with the warehouse's initial rows. Existing data is left unchanged.
    """
    default_series = build_default_series(warehouse.spark, url_template)
    create_tasks = [
        warehouse.table(spec).create for spec in LAYER_TABLES if spec is not CATALOG
    ]
    run_concurrently(
        warehouse.spark,
        lambda: add_series(warehouse, default_series, now),
        *create_tasks,
    )
    register_tables(warehouse, LAYER_TABLES, prefix)


def register_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec], prefix: str = ""
) -> None:
    """Register tables for SQL queries as ``<prefix><layer>.<table>``."""
    if not re.fullmatch(r"\w*", prefix, re.ASCII):
        raise ValueError(
            f"the prefix {prefix!r} may hold only letters, digits and underscores"
        )
    for layer in {spec.layer for spec in specs}:
        location = f"{warehouse.root}/{layer}".replace("\\", "\\\\").replace("'", "\\'")
        warehouse.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {prefix}{layer} LOCATION '{location}'"
        )
    qualified_names = {spec: f"{prefix}{spec.layer}.{spec.name}" for spec in specs}
    register_tasks = (
        partial(warehouse.table(spec).expose, name)
        for spec, name in qualified_names.items()
    )
    run_concurrently(warehouse.spark, *register_tasks)


def publish_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Publish the mart, the forward-filled mart and the silver pivot as views.

    The views are plain SQL over the registered tables, so they reflect all later writes.
    """
    register_tables(warehouse, (SILVER, MART), prefix)
    silver = prefix + SILVER.layer
    gold = prefix + MART.layer
    layout = warehouse.mart_layout()
    views = {
        f"{gold}.v_macro_daily": f"SELECT * FROM {gold}.{MART.name} ORDER BY ref_date",
        f"{gold}.v_macro_daily_ffill": _build_filled_mart_sql(
            f"{gold}.{MART.name}", layout
        ),
        f"{gold}.v_series_pivot": _build_pivot_sql(f"{silver}.{SILVER.name}", layout),
        f"{silver}.v_series_pivot": _build_pivot_sql(f"{silver}.{SILVER.name}", layout),
    }
    for name, query in views.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def add_measures(
    warehouse: Warehouse, extra_layout: MartLayout, now: datetime, prefix: str = ""
) -> None:
    """Add the columns in ``extra_layout`` to the mart, backfill them and republish the views.

    The layout is persisted so later runs keep the new columns up to date. It is saved only after
    the table schema has been extended, so an interrupted call can be retried safely.
    """
    layout = warehouse.mart_layout().extended(extra_layout)
    if layout != warehouse.mart_layout():
        extended_mart = warehouse.table(layout.spec)
        extended_mart.replace(extended_mart.read())
        layout_json = lit(json.dumps(asdict(layout))).alias("layout")
        warehouse.table(MART_LAYOUT).replace(
            warehouse.spark.range(1, numPartitions=1).select(layout_json)
        )
    rebuild_mart(warehouse, now)
    publish_views(warehouse, prefix)


def _build_filled_mart_sql(mart_table: str, layout: MartLayout) -> str:
    fill_exprs = (
        f"last({column}, true) OVER behind AS {name}"
        for name, column in layout.fills.items()
    )
    return f"""
        SELECT ref_date, {", ".join(layout.measures)}, {", ".join(fill_exprs)}
        FROM {mart_table}
        WINDOW behind AS (ORDER BY ref_date ROWS {FORWARD_FILL_ROWS} PRECEDING)
        ORDER BY ref_date
    """


def _build_pivot_sql(silver_table: str, layout: MartLayout) -> str:
    pivot_exprs = (
        f"max(value_num) FILTER (WHERE series_id = {json.dumps(series_id)}) AS {name}"
        for name, series_id in layout.series.items()
    )
    return f"SELECT ref_date, {', '.join(pivot_exprs)} FROM {silver_table} GROUP BY ref_date ORDER BY ref_date"
