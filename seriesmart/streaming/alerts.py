"""Streaming job that raises alerts after each silver load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from seriesmart.operators.events import detect_catalog_alerts
from seriesmart.operators.merge import get_first_per_key
from seriesmart.operators.timeseries import get_latest_rows
from seriesmart.plans.gold import append_events
from seriesmart.schemas import (
    BIGINT,
    CATALOG,
    DATE,
    EVENTS,
    SILVER,
    VALUE_DECIMAL,
    TableSpec,
    optional,
    required,
)
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming.landing import drain, read_landing_stream

LIVE_EVENTS = EVENTS.extended(optional("previous_value", VALUE_DECIMAL))

# The job's only state: the two latest points of each series, as of micro-batch ``batch_id``.
LATEST_POINTS = TableSpec(
    "state",
    "newest_points",
    (
        required("series_id", BIGINT),
        required("ref_date", DATE),
        required("value_num", VALUE_DECIMAL),
        required("batch_id", BIGINT),
    ),
    key=SILVER.key,
)


def alert_on_loads(
    warehouse: Warehouse, folder: str, files_per_batch: int | None = None
) -> None:
    """Evaluate alerts on each active series' latest change after every load; record events once.

    Silver rows must land in ``folder`` in ``load_ts`` order, and no load may span micro-batches.
    """
    state_table = warehouse.table(LATEST_POINTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read()
        # State is written last, so any batch recorded in it has been fully processed.
        if not state_df.filter(col("batch_id") >= batch_id).isEmpty():
            return
        points_df = state_df.drop("batch_id").unionByName(
            batch_df, allowMissingColumns=True
        )
        alerts_df = detect_catalog_alerts(
            compute_steps_per_load(points_df), warehouse.read(CATALOG)
        )
        first_alerts_df = get_first_per_key(alerts_df, EVENTS.key, ["load_ts"])
        events_df = first_alerts_df.withColumnRenamed("load_ts", "created_at")
        append_events(warehouse.table(LIVE_EVENTS), events_df)
        state_table.replace(
            get_latest_rows(points_df, 2).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
        )

    loads_df = read_landing_stream(warehouse.spark, folder, SILVER, files_per_batch)
    drain(
        warehouse,
        "alerts",
        loads_df.select(*SILVER.key, "value_num", "load_ts"),
        process_batch,
    )


def compute_steps_per_load(rows: DataFrame) -> DataFrame:
    """Return each series' latest point and previous value as of every ``load_ts``.

    Rows with a null ``load_ts`` are the initial state. Each row is compared with the latest point
    loaded before it. The running maximum of the older point in each pair is the second-latest
    point, so running maxima are sufficient.
    """
    load_window = Window.partitionBy("series_id").orderBy("load_ts", "ref_date")
    running_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    point = struct("ref_date", "value_num")
    prior_latest = col("leader")
    older_point = when(prior_latest.isNotNull(), least(point, prior_latest))
    is_last_in_load = ~lead("load_ts").over(load_window).eqNullSafe(col("load_ts"))
    return (
        rows.withColumns(
            {
                "leader": F.max(point).over(preceding_window),
                "ends_load": is_last_in_load,
            }
        )
        .withColumns(
            {
                "newest": greatest(point, prior_latest),
                "runner_up": F.max(older_point).over(running_window),
            }
        )
        .filter(col("ends_load") & isnotnull("load_ts"))
        .selectExpr(
            "series_id", "load_ts", "newest.*", "runner_up.value_num AS previous_value"
        )
    )
