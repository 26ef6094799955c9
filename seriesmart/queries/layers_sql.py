"""DuckDB SQL for the expected results of the layer queries. Generated event IDs are excluded."""

from seriesmart.queries import shared_sql as sql

TABLE_ROW_COUNTS = """
SELECT 'etl' AS layer, 'series_catalog' AS table_name, count(*) AS row_count
FROM (SELECT series_id FROM series_catalog UNION SELECT unnest([1, 11, 432, 433]))
UNION ALL SELECT 'etl', 'run_log', count(*) FROM run_log
UNION ALL SELECT 'etl', 'flow_checkpoints', count(*) FROM flow_checkpoints
UNION ALL SELECT 'bronze', 'series_raw', count(*) FROM series_raw
UNION ALL SELECT 'silver', 'series_daily', count(*) FROM series_daily
UNION ALL SELECT 'gold', 'dm_macro_daily', count(*) FROM dm_macro_daily
UNION ALL SELECT 'gold', 'dm_events', count(*) FROM dm_events
"""

INGESTED_BRONZE = f"SELECT * FROM {sql.select_bronze_after_ingest('series_raw')}"

REFINED_SILVER = (
    f"SELECT * FROM {sql.select_silver_after_refine('series_raw', 'series_daily')}"
)

REBUILT_MART = (
    f"SELECT * FROM {sql.select_mart_after_rebuild('series_daily', 'dm_macro_daily')}"
)

EVENTS_AFTER_ALERTS = f"""
SELECT * EXCLUDE (event_id) FROM dm_events UNION ALL {sql.select_new_mart_alerts("dm_macro_daily")}
"""

LAST_YEAR_OF_SILVER = f"""
SELECT series_id, ref_date, value_num FROM series_daily WHERE {sql.LAST_YEAR}
"""

FILLED_MART = f"""
SELECT ref_date, {sql.MEASURES},
    arg_max(selic_meta_aa, ref_date) OVER w AS selic_meta_ff,
    arg_max(selic_diaria_ad, ref_date) OVER w AS selic_diaria_ff,
    arg_max(usd_brl_ptax, ref_date) OVER w AS usd_brl_ptax_ff,
    arg_max(ipca_12m, ref_date) OVER w AS ipca_12m_ff
FROM dm_macro_daily
WINDOW w AS (ORDER BY ref_date ROWS 7 PRECEDING)
"""

_FILLED_REBUILT_MART = FILLED_MART.replace("dm_macro_daily", f"({REBUILT_MART})")


def _longest_unmapped_series_sql(unit: str) -> str:
    return f"""(FROM series_daily WHERE series_id = (
        SELECT series_id FROM {sql.filter_by_unit(unit)} WHERE series_id NOT IN (1, 11, 432, 433)
        GROUP BY series_id ORDER BY count(*) DESC, series_id LIMIT 1))"""


FILLED_EXTENDED_MART = f"""
SELECT ref_date, {sql.MEASURES}, extra_quote, extra_mm, extra_12m, COLUMNS('_ff$'),
    arg_max(extra_quote, ref_date) OVER w AS extra_quote_ff,
    arg_max(extra_12m, ref_date) OVER w AS extra_12m_ff
FROM ({_FILLED_REBUILT_MART})
LEFT JOIN (SELECT ref_date, value_num AS extra_quote FROM {_longest_unmapped_series_sql("LCU per unit")})
    USING (ref_date)
LEFT JOIN (
    SELECT ref_date, value_num AS extra_mm, TRY_CAST(
        sum(value_num) OVER (ORDER BY ref_date ROWS 11 PRECEDING) AS DECIMAL(18, 6)) AS extra_12m
    FROM {_longest_unmapped_series_sql("% per month")}) USING (ref_date)
WINDOW w AS (ORDER BY ref_date ROWS 7 PRECEDING)
"""

SYNCED_VIEWS = f"""
SELECT 'v_macro_daily_ffill' AS view_name, * FROM ({_FILLED_REBUILT_MART})
UNION ALL BY NAME SELECT 'v_macro_daily' AS view_name, * EXCLUDE (load_ts) FROM ({REBUILT_MART})
UNION ALL BY NAME
SELECT 'v_series_pivot' AS view_name, * EXCLUDE (ipca_12m) FROM {sql.select_mart_measures("series_daily")}
"""

SYNCED_EVENTS = "SELECT * FROM dm_events"
