"""Fetch responses from the remote service into the landing layer."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from seriesmart.operators.merge import apply_defaults
from seriesmart.operators.requests import with_url
from seriesmart.operators.responses import HTTP_OK
from seriesmart.schemas import FETCH_RESULTS, FAILED_REQUESTS
from seriesmart.sources.transports import Transport
from seriesmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fetch(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    now: datetime,
    run_id: str,
) -> DataFrame:
    """Send the planned requests, write the raw responses to the landing layer and return them.

    Responses are persisted once per ``run_id``, so restarting the job or re-evaluating the result
    does not call the service again. Failed URLs go to the ``failed_requests`` table.
    """
    landing_table = warehouse.table(
        replace(FETCH_RESULTS, name=f"{FETCH_RESULTS.name}/{run_id}")
    )
    if not landing_table.exists():
        url_requests = with_url(requests).select(
            "series_id", "url", "window_start", "window_end"
        )
        call_id = xxhash64(lit(run_id), *FETCH_RESULTS.key)
        id_cols = {"request_id": call_id, "response_id": call_id}
        landing_table.replace(transport(url_requests).withColumns(id_cols))
    responses = landing_table.read()

    failures_table = warehouse.table(FAILED_REQUESTS)
    failed = responses.filter(~col("http_status").eqNullSafe(HTTP_OK))
    if count := failures_table.insert_missing(
        apply_defaults(failed, FAILED_REQUESTS, now)
    ):
        logger.warning(
            "%d requests failed; their URLs are in %s", count, failures_table.path
        )
    return responses
