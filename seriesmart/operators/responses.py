"""Parse API responses into observations.

A response body is a JSON array of objects in which ``data`` is the date and ``valor`` the value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    try_variant_get,
    unix_micros,
    when,
    zeroifnull,
)

from seriesmart.functions import variants
from seriesmart.functions.dates import read_day_first_date
from seriesmart.schemas import OBSERVATION_KEY
from seriesmart.session import repartition_if_few_files

HTTP_OK = 200

# Sort order for deduplication: the last element for each series and date is kept.
ELEMENT_ORDER = ("fetched_at", "response_id", "element_pos")

# Fast path for the most common value format. The comma means the value must have been a JSON
# string, and it needs no escaping, so JSON serialization can be skipped.
_PLAIN_VALUE_PATTERN = r"\A[-0-9.]*+,[0-9]*+\z"


def join_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's series and date window to its responses, joining on ``request_id``.

    Joining before parsing shuffles one row per response instead of one per observation.
    """
    request_windows = requests.select(
        "request_id", "series_id", "window_start", "window_end"
    )
    return responses.join(request_windows, "request_id")


def parse_elements(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per element, or one row for a non-array body.

    Valid rows have ``ref_date``, ``value_raw`` and ``payload_json``; rejected rows have a
    ``reason`` and their ``original_json``. An invalid element does not affect the rest of its array.

    The input is repartitioned only if it has too few files to use all cores.
    """
    successful = repartition_if_few_files(
        responses.filter(col("http_status") == HTTP_OK), "response_id"
    )
    parsed = variants.with_observations(successful, col("body"))
    original_json = coalesce(
        variants.get_original_json("element", "element"), to_json("element")
    )
    date = variants.get_field("element", "data")
    value = variants.get_field("element", "valor")
    value_text = col("value_text")
    is_plain = col("is_plain")
    elements = (
        variants.explode_items(parsed, "element")
        .withColumn("date_text", try_variant_get("element", "$.data", "string"))
        .withColumn("value_text", try_variant_get("element", "$.valor", "string"))
        .withColumn("ref_date", read_day_first_date(col("date_text")))
        .withColumn("is_plain", value_text.rlike(_PLAIN_VALUE_PATTERN))
        .withColumn(
            "value_raw", when(is_plain, value_text).otherwise(variants.stringify(value))
        )
        .withColumn(
            "is_usable",
            isnotnull("ref_date") & (value_text.isNotNull() | value.isNotNull()),
        )
    )
    reason = (
        when(col("element_pos") == variants.WHOLE_BODY_POS, "bad_body")
        .when(~original_json.startswith("{"), "not_object")
        .when(coalesce("date_text", lit("")) == "", "no_date")
        .when(value.isNull(), "no_value")
        .otherwise("bad_date")
    )
    string_json = when(variants.string_value(value).isNotNull(), to_json(value))
    value_json = coalesce(
        variants.get_original_json("element", "valor"), string_json, "value_raw"
    )
    fallback_payload = format_string(
        '{"data":"%s","valor":%s}', "date_text", value_json
    )
    payload = when(
        is_plain, build_payload_json(col("date_text"), value_text)
    ).otherwise(fallback_payload)
    is_rejected = ~col("is_usable")
    return elements.withColumns(
        {
            "payload_json": when(~is_rejected, payload),
            "reason": when(is_rejected, reason),
            "date_text": when(is_rejected, variants.string_value(date)),
            "original_json": when(is_rejected, coalesce("bad_body", original_json)),
        }
    ).drop("http_status", "element", "value_text", "is_plain", "is_usable", "bad_body")


def build_payload_json(date_text: Column, value_text: Column) -> Column:
    """Build an observation's JSON payload. Neither input may contain characters to escape."""
    return concat(
        lit('{"data":"'), date_text, lit('","valor":"'), value_text, lit('"}')
    )


def deduplicate_elements(elements: DataFrame, apart: Column | None = None) -> DataFrame:
    """Keep the latest valid element per series and date, plus all rejected ones, in one pass.

    The ``elements`` output column counts the input elements behind each row. ``apart`` is an
    optional extra grouping key: valid elements that differ in it are deduplicated separately.
    """
    rejected_key = when(
        isnotnull("reason"), concat_ws(":", "response_id", "element_pos")
    )
    group_cols = [*OBSERVATION_KEY, rejected_key, *([] if apart is None else [apart])]
    other_cols = [
        name
        for name in elements.columns
        if name not in (*OBSERVATION_KEY, *ELEMENT_ORDER)
    ]
    latest = F.max(struct(*ELEMENT_ORDER, *other_cols)).alias("last")
    deduplicated = elements.groupBy(*group_cols).agg(
        latest, count("*").alias("elements")
    )
    return deduplicated.select(*OBSERVATION_KEY, "last.*", "elements")


def with_element_count(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``element_count``, which is null for failed or non-array responses."""
    body = when(col("http_status") == HTTP_OK, col("body"))
    parsed = variants.with_observations(
        repartition_if_few_files(responses, "response_id"), body
    )
    return parsed.withColumn("element_count", array_size("document")).drop(
        "body", "document"
    )


def get_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each request by its latest successful response, or else its latest of any status.

    Elements are counted and responses aggregated per request before the join, so bodies stay out
    of the join and heavily retried requests do not skew it.
    """
    succeeded = col("http_status").eqNullSafe(HTTP_OK).alias("succeeded")
    sort_key = struct(
        succeeded, "fetched_at", "response_id", "http_status", "element_count"
    )
    best_responses = (
        with_element_count(responses)
        .groupBy("request_id")
        .agg(count("*").alias("attempts"), F.max(sort_key).alias("answer"))
        .select("request_id", "attempts", "answer.*")
    )
    outcome = (
        when(isnull("attempts"), "unanswered")
        .when(~col("succeeded"), "failed")
        .when(isnull("element_count"), "malformed")
        .when(col("element_count") == 0, "empty")
        .otherwise("ok")
    )
    return requests.join(best_responses, "request_id", "left").select(
        "request_id",
        "series_id",
        zeroifnull("attempts").alias("attempts"),
        "response_id",
        "http_status",
        (unix_micros("fetched_at") - unix_micros("requested_at")).alias("wait_micros"),
        "element_count",
        outcome.alias("outcome"),
    )


def overdue_requests(
    requests: DataFrame, responses: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return requests with no successful response within ``deadline``, with failed attempt counts.

    Responses are matched to requests with an inner join so that Spark can split skewed partitions
    on the response side when a single request has many responses.
    """
    latency_micros = unix_micros("fetched_at") - unix_micros("requested_at")
    on_time_attempts = (
        responses.join(requests, "request_id")
        .filter(latency_micros.between(0, deadline // timedelta(microseconds=1)))
        .groupBy("request_id")
        .agg(
            count("*").alias("tries"),
            bool_or(col("http_status") == HTTP_OK).alias("met"),
        )
    )
    overdue = requests.join(on_time_attempts, "request_id", "left").filter(
        ~col("met").eqNullSafe(True)
    )
    failed_attempts = zeroifnull("tries").alias("failed_attempts")
    return overdue.select("request_id", "series_id", "requested_at", failed_attempts)
