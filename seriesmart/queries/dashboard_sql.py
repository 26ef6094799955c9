"""DuckDB reference SQL for the dashboard queries."""

from seriesmart.queries import shared_sql as sql

LATEST_EVENTS = """
SELECT row_number() OVER (ORDER BY created_at DESC, ref_date DESC, series_id, event_type)::INT
    AS place, * EXCLUDE (event_id)
FROM dm_events
QUALIFY place <= 20
"""

LATEST_MART_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY ref_date DESC) AS INT) AS place, *
FROM {sql.select_mart_measures("series_daily")}
QUALIFY place <= 20
"""

KPI_CARDS = f"""
SELECT 'selic_meta_aa' AS measure, max(ref_date) AS ref_date,
    arg_max(value_num, ref_date) AS latest_value
FROM series_daily WHERE series_id = 432
UNION ALL SELECT 'usd_brl_ptax', max(ref_date), arg_max(value_num, ref_date)
FROM series_daily WHERE series_id = 1
UNION ALL SELECT 'ipca_12m', max(ref_date), arg_max(total, ref_date)
FROM {sql.select_rolling_inflation_sums()}
"""

CHART_LINES = f"""
WITH grid AS (
    SELECT ref_date, unnest([432, 11, 1, 433]) AS series_id,
        unnest(['selic_meta_aa', 'selic_diaria_ad', 'usd_brl_ptax', 'ipca_12m']) AS measure
    FROM (SELECT DISTINCT ref_date FROM series_daily)),
observed AS (
    SELECT series_id, ref_date, value_num AS observed_value FROM series_daily WHERE series_id <> 433
    UNION ALL SELECT 433, ref_date, total FROM {sql.select_rolling_inflation_sums()}),
marked AS (
    SELECT series_id, ref_date, string_agg(event_type, ',' ORDER BY event_type) AS types
    FROM dm_events GROUP BY ALL)
SELECT ref_date, measure, observed_value,
    arg_max(observed_value, ref_date) OVER ({sql.SERIES_WINDOW} ROWS 7 PRECEDING) AS line_value,
    coalesce(types, '') AS markers
FROM grid
LEFT JOIN observed USING (series_id, ref_date)
LEFT JOIN marked USING (series_id, ref_date)
"""

EVENTS_BY_MONTH = f"""
WITH moves AS (
    SELECT *, CASE WHEN json_type(doc, '$.pct_change') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN abs(CAST(doc -> '$.pct_change' AS DOUBLE)) END AS move
    FROM (SELECT *, {sql.document("details")} AS doc FROM dm_events))
SELECT CAST(date_trunc('month', ref_date) AS DATE) AS month_start, event_type,
    count(*) AS event_count, count(DISTINCT series_id) AS series_count, max(move) AS largest_move,
    first(series_id ORDER BY move DESC, series_id) FILTER (move IS NOT NULL) AS top_series_id
FROM moves
GROUP BY ALL
"""
