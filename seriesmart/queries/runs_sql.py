"""DuckDB SQL for the expected results of the run queries."""

from seriesmart.queries import shared_sql as sql
from seriesmart.queries.catalog_sql import CATALOG_AFTER_REGISTRATION, UPDATED_CATALOG

_AFTER_DAILY_RUN = f"""
WITH bronze AS MATERIALIZED {sql.select_bronze_after_ingest("series_raw", sql.LAST_YEAR)},
silver AS MATERIALIZED {sql.select_silver_after_refine("bronze", "series_daily")},
mart AS MATERIALIZED {sql.select_mart_after_rebuild("silver", "dm_macro_daily")},
added AS ({sql.select_new_mart_alerts("mart")})
"""

_DATE_TOTALS = """
    (SELECT count(*) FROM bronze b WHERE b.ref_date = mart.ref_date) AS bronze_rows,
    (SELECT count(*) FROM silver s WHERE s.ref_date = mart.ref_date) AS silver_rows,
    (SELECT sum(value_num) FROM silver s WHERE s.ref_date = mart.ref_date) AS silver_sum
"""

_RUN_REPORT = f"""
SELECT ref_date, {sql.MEASURES}, {_DATE_TOTALS},
    (SELECT coalesce(string_agg(event_type, ',' ORDER BY event_type), '')
     FROM added WHERE added.ref_date = mart.ref_date) AS new_events
FROM mart
"""

DATES_AFTER_DAILY_RUN = _AFTER_DAILY_RUN + _RUN_REPORT

_RUN_DAYS = ("0001-01-01", "2025-06-23", "2025-06-24", "2025-06-30", "2025-07-01")


def _build_run_ctes(number: int) -> str:
    """Build the CTEs for the table state after run ``number``, based on the previous run's CTEs."""
    run_day, prev = _RUN_DAYS[number], number - 1
    ingest_filter = f"""ref_date BETWEEN DATE '{run_day}' - 365 AND DATE '{run_day}'
        AND fetched_at >= TIMESTAMPTZ '{_RUN_DAYS[prev]} 10:30:00+00'
        AND fetched_at < TIMESTAMPTZ '{run_day} 10:30:00+00'"""
    alerts_sql = sql.select_new_mart_alerts(f"mart{number}").replace(
        "dm_events", f"events{prev}"
    )
    ctes = f"""
        bronze{number} AS MATERIALIZED {sql.select_bronze_after_ingest(f"bronze{prev}", ingest_filter)},
        silver{number} AS MATERIALIZED {sql.select_silver_after_refine(f"bronze{number}", f"silver{prev}")},
        mart{number} AS MATERIALIZED {sql.select_mart_after_rebuild(f"silver{number}", f"mart{prev}")},
        added{number} AS MATERIALIZED ({alerts_sql}),
        events{number} AS (FROM events{prev} UNION ALL BY NAME FROM added{number}),
        report{number} AS (
            WITH bronze AS (FROM bronze{number}), silver AS (FROM silver{number}),
                mart AS (FROM mart{number}), added AS (FROM added{number})
            SELECT DATE '{run_day}' AS run_day, * FROM ({_RUN_REPORT}))"""
    return ctes.replace("series_catalog", "corrected") if number > 2 else ctes


DATES_AFTER_EACH_RUN = f"""
WITH bronze0 AS (FROM series_raw), silver0 AS (FROM series_daily),
mart0 AS (FROM dm_macro_daily), events0 AS (FROM dm_events),
registered AS MATERIALIZED ({CATALOG_AFTER_REGISTRATION}),
corrected AS MATERIALIZED ({UPDATED_CATALOG.replace("series_catalog", "registered")}),
{",".join(map(_build_run_ctes, (1, 2, 3, 4)))}
FROM report1 UNION ALL FROM report2 UNION ALL FROM report3 UNION ALL FROM report4
"""

DATES_AFTER_BACKFILL = f"""
WITH bronze AS MATERIALIZED {sql.select_bronze_after_ingest("(FROM series_raw LIMIT 0)", sql.SINCE_2015)},
silver AS MATERIALIZED {sql.select_silver_after_refine("bronze", "(FROM series_daily LIMIT 0)")}
SELECT ref_date, {sql.MEASURES}, {_DATE_TOTALS} FROM {sql.select_mart_measures("silver")} mart
"""

SERIES_AFTER_DAILY_RUN = f"""
{_AFTER_DAILY_RUN}
SELECT series_id,
    count(ingested_at) AS bronze_rows,
    count(load_ts) AS silver_rows,
    count(event_type) AS event_rows,
    count(*) FILTER (ingested_at = {sql.NOW}) AS ingested_rows,
    count(*) FILTER (load_ts = {sql.NOW}) AS loaded_rows,
    max(ref_date) AS last_date,
    sum(value_num) AS silver_sum
FROM (
    SELECT series_id, ingested_at FROM bronze
    UNION ALL BY NAME SELECT series_id, load_ts, ref_date, value_num FROM silver
    UNION ALL BY NAME SELECT series_id, event_type FROM dm_events
    UNION ALL BY NAME SELECT series_id, event_type FROM added)
GROUP BY series_id
"""

_IS_NEW_SERIES = "series_id NOT IN (SELECT series_id FROM series_raw)"

ONBOARDED_SERIES = f"""
WITH bronze AS MATERIALIZED
    {sql.select_bronze_after_ingest("(FROM series_raw LIMIT 0)", f"{sql.SINCE_2015} AND {_IS_NEW_SERIES}")},
silver AS {sql.select_silver_after_refine("bronze", "series_daily")}
SELECT series_id,
    (SELECT count(*) FROM bronze b WHERE b.series_id = c.series_id) AS bronze_rows,
    count(ref_date) AS silver_rows,
    min(ref_date) AS first_date,
    max(ref_date) AS last_date,
    sum(value_num) AS silver_sum
FROM series_catalog c LEFT JOIN silver USING (series_id)
WHERE active AND {_IS_NEW_SERIES}
GROUP BY series_id
"""

REFINE_LOG_ROWS = f"""
WITH pending AS (
    SELECT count(*) AS candidates, count(value_num) AS readable
    FROM {sql.select_typed_bronze("series_raw")} ANTI JOIN series_daily USING (series_id, ref_date)),
attempts AS (
    SELECT 1 AS attempt, candidates AS rows_read, readable AS rows_written FROM pending
    UNION ALL SELECT 2, candidates - readable, 0 FROM pending)
SELECT attempt,
    (SELECT coalesce(max(run_id), 0) FROM run_log WHERE run_id < {2**62}) + attempt AS run_id,
    'refine' AS workflow_name,
    CASE WHEN rows_read = rows_written THEN 'SUCCESS' ELSE 'WARN' END AS status,
    rows_read,
    rows_written,
    (SELECT count(*) FROM run_log) + attempt AS log_rows
FROM attempts
"""

ROWS_AFTER_WATERMARK = f"""
SELECT series_id, ref_date, value_raw, ingested_at,
    CAST(max({sql.utc_day("ingested_at")}) OVER () AS VARCHAR) AS new_mark
FROM series_raw
WHERE coalesce({sql.utc_day("ingested_at")} > (
    SELECT {sql.parse_iso_date("checkpoint_val")} FROM flow_checkpoints
    WHERE checkpoint_key = 'silver.upsert'), true)
"""

RUNS_BY_DAY = """
SELECT workflow_name,
    CAST(timezone('America/Sao_Paulo', started_at) AS DATE) AS run_day,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status = 'ERROR') AS failed,
    count(*) FILTER (status NOT IN ('SUCCESS', 'WARN', 'ERROR')) AS other_status,
    count(*) FILTER (finished_at IS NULL) AS unfinished,
    CAST(sum(rows_read) AS BIGINT) AS rows_read,
    CAST(sum(rows_written) AS BIGINT) AS rows_written,
    median(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at >= started_at) / 1e6
        AS median_seconds
FROM run_log
GROUP BY ALL
"""

ADVANCED_WATERMARKS = f"""
WITH RECURSIVE windows AS MATERIALIZED (
    SELECT DISTINCT 'ingest.' || series_id AS checkpoint_key, window_start,
        least(window_end, DATE '2025-07-01') AS window_end
    FROM {sql.PARSED_RESPONSES} JOIN fetch_requests USING (request_id)
    WHERE json_type(doc) = 'ARRAY'
        AND series_id IN (SELECT series_id FROM series_catalog WHERE active)),
marks AS (
    SELECT checkpoint_key, {sql.parse_iso_date("checkpoint_val")} AS mark
    FROM flow_checkpoints WHERE mark <= DATE '2025-07-01'),
reach AS (
    SELECT checkpoint_key, greatest(mark, DATE '2014-12-31') AS mark, false AS has_moved
    FROM windows LEFT JOIN marks USING (checkpoint_key)
    UNION
    SELECT checkpoint_key, window_end, true FROM reach JOIN windows USING (checkpoint_key)
    WHERE window_start <= mark + 1 AND window_end > mark),
moved AS (
    SELECT checkpoint_key, CAST(max(mark) AS VARCHAR), {sql.NOW}
    FROM reach WHERE has_moved GROUP BY checkpoint_key)
SELECT * FROM flow_checkpoints ANTI JOIN moved USING (checkpoint_key) UNION ALL FROM moved
"""
