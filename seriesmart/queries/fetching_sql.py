"""DuckDB SQL for the expected results of the fetching queries."""

from seriesmart.queries import shared_sql as sql
from seriesmart.queries.quality_sql import GAPS

FETCHABLE_SERIES = "(SELECT * FROM series_catalog WHERE active AND series_id <> 0 AND source_url <> '')"

REQUEST_URL = """source_url || '?formato=json&dataInicial=' || strftime(window_start, '%d/%m/%Y')
    || '&dataFinal=' || strftime(window_end, '%d/%m/%Y')"""

DAILY_REQUESTS = f"""
SELECT series_id, series_name, coalesce(nullif(frequency, ''), 'daily') AS frequency,
    DATE '2025-05-31' AS window_start, DATE '2025-06-30' AS window_end, {REQUEST_URL} AS url
FROM {FETCHABLE_SERIES}
"""

BACKFILL_REQUESTS = f"""
SELECT series_id, make_date(year, 1, 1) AS window_start,
    least(make_date(year, 12, 31), DATE '2025-07-01') AS window_end, {REQUEST_URL} AS url
FROM (SELECT *, unnest(range(2015, 2026)) AS year FROM {FETCHABLE_SERIES})
"""

CATCHUP_REQUESTS = f"""
WITH marks AS (
    SELECT checkpoint_key, {sql.parse_iso_date("checkpoint_val")} AS last_mark
    FROM flow_checkpoints WHERE last_mark <= DATE '2025-07-01')
SELECT series_id, last_mark,
    CASE WHEN last_mark IS NULL THEN 'backfill' ELSE 'resume' END AS fetch_mode,
    greatest(last_mark - 30, DATE '2015-01-01') AS window_start,
    DATE '2025-07-01' AS window_end
FROM {FETCHABLE_SERIES} LEFT JOIN marks ON checkpoint_key = 'ingest.' || series_id
"""

RECORDED_RESPONSES = f"""
WITH recorded AS (
    SELECT series_id, response_id, http_status, body
    FROM api_responses JOIN fetch_requests USING (request_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC))
SELECT series_id,
    source_url || '?formato=json&dataInicial=01/07/2024&dataFinal=01/07/2025' AS url,
    CASE WHEN response_id IS NULL THEN 404 ELSE http_status END AS http_status,
    body
FROM {FETCHABLE_SERIES} LEFT JOIN recorded USING (series_id)
"""

REQUEST_OUTCOMES = f"""
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS tries, {sql.document("body")} AS doc
    FROM api_responses
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id
        ORDER BY http_status IS NOT DISTINCT FROM 200 DESC, fetched_at DESC, response_id DESC))
SELECT request_id, series_id, coalesce(tries, 0) AS attempts, response_id, http_status,
    epoch_us(fetched_at) - epoch_us(requested_at) AS wait_micros,
    CASE WHEN http_status = 200 AND json_type(doc) = 'ARRAY'
        THEN CAST(json_array_length(doc) AS INT) END AS element_count,
    CASE WHEN response_id IS NULL THEN 'unanswered'
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN element_count IS NULL THEN 'malformed'
        WHEN element_count = 0 THEN 'empty'
        ELSE 'ok' END AS outcome
FROM fetch_requests LEFT JOIN answers USING (request_id)
"""

LANDED_OBSERVATIONS = f"""
SELECT response_id, element_pos, series_id, ref_date, value_raw, payload_json,
    ref_date BETWEEN window_start AND window_end AS in_window
FROM {sql.OBSERVATIONS}
"""

REJECTED_ELEMENTS = f"""
SELECT response_id, -1 AS element_pos, request_id, 'bad_body' AS reason, NULL AS date_text
FROM {sql.PARSED_RESPONSES} WHERE json_type(doc) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT response_id, element_pos, request_id,
    CASE WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(element ->> '$.data', '') = '' THEN 'no_date'
        WHEN value_raw IS NULL THEN 'no_value'
        ELSE 'bad_date' END,
    date_text
FROM {sql.RESPONSE_ELEMENTS} WHERE ref_date IS NULL OR value_raw IS NULL
"""

GAP_REQUESTS = f"""
WITH days AS (
    SELECT series_id, source_url, date_before, date_after,
        CAST(unnest(range(date_before + 1, date_after, INTERVAL 1 DAY)) AS DATE) AS day,
        replace(replace({sql.FREQUENCY}, 'daily', 'day'), 'ly', '') AS period
    FROM ({GAPS}) JOIN {FETCHABLE_SERIES} USING (series_id)),
pieces AS (
    SELECT series_id, source_url, min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT date_trunc(period, day)) FILTER (
            date_trunc(period, day) > date_before AND day < date_trunc(period, date_after)
            AND (period <> 'day' OR isodow(day) <= 5)) AS missing
    FROM days GROUP BY series_id, source_url, date_before, year(day) HAVING missing > 0)
SELECT series_id, min(first_day) AS window_start, max(last_day) AS window_end,
    CAST(sum(missing) AS BIGINT) AS missing_periods, {REQUEST_URL} AS url
FROM pieces GROUP BY series_id, source_url, year(first_day)
"""
