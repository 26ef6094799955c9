"""DuckDB batch SQL for the expected final results of the streaming queries."""

from seriesmart.queries import shared_sql as sql
from seriesmart.queries.revisions_sql import DEDUPLICATED_FEED

_PARSED_VALUE = sql.comma_number("value_raw")

REFRESHED_MART = f"""
WITH silver AS MATERIALIZED (
    SELECT series_id, ref_date, {_PARSED_VALUE} AS value_num
    FROM {sql.select_latest_observations(f"{_PARSED_VALUE} IS NOT NULL")})
SELECT *
FROM {sql.select_mart_measures("silver")}
JOIN (SELECT ref_date, count(*) AS silver_rows, sum(value_num) AS silver_sum FROM silver GROUP BY 1)
    USING (ref_date)
"""

BRONZE_FROM_FEED = f"""
SELECT series_id, ref_date, value_raw, payload_json, source, received_at AS ingested_at
FROM {DEDUPLICATED_FEED}
"""

BATCH_AND_STREAM_BRONZE = f"""
SELECT series_id, ref_date, last.value_raw, last.payload_json, last.ingested_at,
    stored.source AS kept_source
FROM (
    FROM (SELECT *, 1 AS turn FROM {sql.select_bronze_after_ingest("series_raw")}
        UNION ALL SELECT *, 2 FROM ({BRONZE_FROM_FEED}))
    QUALIFY 1 = row_number() OVER (PARTITION BY series_id, ref_date ORDER BY ingested_at DESC, turn)
) last
LEFT JOIN series_raw stored USING (series_id, ref_date)
"""

FIRST_TRIGGERED_ALERTS = f"""
WITH known AS MATERIALIZED (
    SELECT series_id, loads.load_ts, max(ref_date) AS ref_date,
        arg_max(loaded.value_num, ref_date) AS value_num,
        arg_max(loaded.value_num, ref_date, 2)[2] AS previous_value
    FROM (SELECT DISTINCT series_id, load_ts FROM series_daily) loads
    JOIN series_daily loaded USING (series_id)
    WHERE loaded.load_ts <= loads.load_ts
    GROUP BY series_id, loads.load_ts)
SELECT series_id, ref_date, event_type, event_value, previous_value, load_ts AS created_at
FROM {sql.select_catalog_events("known")}
QUALIFY load_ts = min(load_ts) OVER (PARTITION BY series_id, ref_date, event_type)
"""

SERIES_CARDS = f"""
SELECT series_id, ref_date, {_PARSED_VALUE} AS value_num, received_at
FROM observation_feed
WHERE {sql.IS_COMPLETE} AND ref_date <= {sql.utc_day("received_at")} AND value_num IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id ORDER BY ref_date DESC, received_at DESC, arrival_id DESC)
"""

HOURLY_FEED_VOLUME = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
    count(DISTINCT arrival_id) AS arrivals,
    count(*) - arrivals AS copies,
    count(DISTINCT arrival_id) FILTER (NOT ({sql.IS_COMPLETE})) AS incomplete,
    count(DISTINCT arrival_id) FILTER ({sql.utc_day("received_at")} - ref_date > 30) AS old_dates
FROM observation_feed
GROUP BY hour_start
"""

OVERDUE_REQUESTS = """
SELECT requests.request_id, series_id, requested_at, count(response_id) AS failed_attempts
FROM fetch_requests requests
LEFT JOIN api_responses responses
    ON responses.request_id = requests.request_id
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
GROUP BY ALL
HAVING count(*) FILTER (http_status = 200) = 0
"""
