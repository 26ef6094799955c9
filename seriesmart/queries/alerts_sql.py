"""DuckDB reference SQL for the alert queries. Unspecified event ids are excluded."""

from seriesmart.queries import shared_sql as sql


def _build_crossovers_sql(relation: str) -> str:
    return f"""(
        WITH means AS (
            SELECT *, count(*) OVER w20 AS seen,
                4 * sum(value_num) OVER w5 - sum(value_num) OVER w20 AS gap
            FROM {relation}
            WINDOW w5 AS ({sql.SERIES_WINDOW} ROWS 4 PRECEDING),
                w20 AS ({sql.SERIES_WINDOW} ROWS 19 PRECEDING))
        SELECT ref_date, series_id, 'CROSS_MM' AS event_type, value_num AS event_value,
            CAST(NULL AS DECIMAL(18, 6)) AS zscore,
            CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction,
            CAST(json_object('direction', direction) AS VARCHAR) AS details
        FROM means
        WHERE seen = 20 AND gap <> 0
        QUALIFY sign(gap) <> lag(sign(gap)) OVER ({sql.SERIES_WINDOW}))"""


SPIKES = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.detect_spikes(sql.with_previous_observation())}"

LEVEL_CHANGES = f"""
SELECT {sql.EVENT_COLUMNS}, previous_value
FROM {sql.detect_level_changes(sql.with_previous_observation(sql.filter_by_unit("% per year")))}
"""

CROSSOVERS = f"SELECT {sql.EVENT_COLUMNS}, direction FROM {_build_crossovers_sql('series_daily')}"

NEW_CATALOG_ALERTS = sql.select_new_events(
    sql.select_catalog_events(sql.newest(sql.with_previous_observation()))
)

EVENTS_AFTER_RECOVERY = f"""
WITH quotes AS {sql.filter_by_unit("LCU per unit")},
found AS (
    SELECT {sql.EVENT_COLUMNS} FROM ({LEVEL_CHANGES})
    UNION ALL SELECT {sql.EVENT_COLUMNS} FROM {sql.detect_spikes(sql.with_previous_observation("quotes"))}
    UNION ALL SELECT {sql.EVENT_COLUMNS} FROM {_build_crossovers_sql("quotes")})
SELECT * EXCLUDE (event_id) FROM dm_events UNION ALL {sql.select_new_events("found")}
"""
