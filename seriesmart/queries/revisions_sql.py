"""DuckDB SQL for the expected results of the revision queries."""

from seriesmart.queries import shared_sql as sql
from seriesmart.queries.quality_sql import NUMBER_FORMATS

DEDUPLICATED_FEED = f"""(
    SELECT * REPLACE (coalesce(nullif(first(source) OVER w, ''), 'STAT/API') AS source)
    FROM (SELECT DISTINCT * FROM observation_feed WHERE {sql.IS_COMPLETE})
    WINDOW w AS (PARTITION BY series_id, ref_date ORDER BY received_at, arrival_id)
    QUALIFY lead(arrival_id) OVER w IS NULL)"""

PARSED_NUMBERS = f"""
SELECT DISTINCT arrival_id, value_raw, {sql.comma_number("value_raw")} AS comma_value,
    {sql.dot_number("value_raw")} AS dot_value
FROM observation_feed
"""

BRONZE_AFTER_FEED = f"""
WITH batch AS {DEDUPLICATED_FEED}
SELECT * FROM series_raw ANTI JOIN batch USING (series_id, ref_date)
UNION ALL
SELECT series_id, ref_date, batch.value_raw, batch.payload_json,
    coalesce(series_raw.source, batch.source), {sql.NOW}
FROM batch LEFT JOIN series_raw USING (series_id, ref_date)
"""

ARRIVAL_OUTCOMES = f"""
SELECT series_id, ref_date,
    CASE WHEN active IS NULL THEN 'unlisted'
        WHEN NOT {sql.LAST_YEAR} THEN 'outside_window'
        WHEN arrived_value IS NULL THEN 'unreadable'
        WHEN value_num IS NULL THEN 'new'
        WHEN value_num <> arrived_value THEN 'revised'
        ELSE 'same' END AS outcome,
    arrived_value,
    CASE WHEN outcome IN ('unlisted', 'outside_window') THEN series_raw.value_raw
        ELSE batch.value_raw END AS bronze_text,
    CASE WHEN outcome = 'new' THEN arrived_value ELSE value_num END AS silver_value
FROM (SELECT *, {sql.comma_number("value_raw")} AS arrived_value FROM {DEDUPLICATED_FEED}) batch
LEFT JOIN series_catalog USING (series_id)
LEFT JOIN series_raw USING (series_id, ref_date)
LEFT JOIN series_daily USING (series_id, ref_date)
"""

_CHANGES_FROM_TYPED = """
SELECT t.*, CASE WHEN s.load_ts IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    s.value_num AS old_value
FROM typed t LEFT JOIN series_daily s USING (series_id, ref_date)
WHERE t.value_num IS NOT NULL AND (s.load_ts IS NULL OR t.value_num <> s.value_num
    OR t.series_name <> s.series_name OR t.unit <> s.unit OR t.source <> s.source)
"""

SILVER_CHANGES = (
    f"WITH typed AS {sql.select_typed_bronze('series_raw')} {_CHANGES_FROM_TYPED}"
)

REPARSED_DOT_DECIMALS = f"""
WITH suspects AS (
    SELECT * FROM series_raw
    WHERE series_id IN (SELECT series_id FROM ({NUMBER_FORMATS}) WHERE suspect)),
typed AS {sql.select_typed_bronze("suspects", sql.dot_number)}
{_CHANGES_FROM_TYPED}
"""

MART_CHANGES = f"""
WITH early AS (SELECT * FROM series_daily WHERE load_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT *, CASE WHEN ref_date IN (SELECT ref_date FROM early) THEN 'update' ELSE 'insert' END
    AS change_kind
FROM (FROM {sql.select_mart_measures("series_daily")} EXCEPT FROM {sql.select_mart_measures("early")})
"""

VERSIONS = f"""
WITH marked AS (
    SELECT *, value_raw IS DISTINCT FROM lag(value_raw) OVER w AS starts
    FROM (SELECT DISTINCT * FROM observation_feed WHERE {sql.IS_COMPLETE})
    WINDOW w AS (PARTITION BY series_id, ref_date ORDER BY received_at, arrival_id)),
numbered AS (
    SELECT *, CAST(sum(starts::INT) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version_no
    FROM marked
    WINDOW w AS (PARTITION BY series_id, ref_date ORDER BY received_at, arrival_id))
SELECT series_id, ref_date, version_no, value_raw, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY series_id, ref_date ORDER BY version_no) AS valid_to,
    count(*) AS arrivals
FROM numbered
GROUP BY series_id, ref_date, version_no, value_raw
"""

MONTH_START_SNAPSHOTS = f"""
WITH cutoffs AS (SELECT make_date(2025, unnest(range(2, 8)), 1) AS known_on),
dates AS (
    SELECT known_on, series_id, ref_date, count(DISTINCT value_raw) AS texts,
        last(value_raw ORDER BY received_at, arrival_id) AS value_raw
    FROM observation_feed JOIN cutoffs ON {sql.utc_day("received_at")} < known_on
    WHERE {sql.IS_COMPLETE} AND ref_date <= {sql.utc_day("received_at")}
    GROUP BY ALL)
SELECT known_on, series_id, count(*) AS known_dates, count(*) FILTER (texts > 1) AS revised_dates,
    max(ref_date) AS newest_date, arg_max(value_raw, ref_date) AS value_raw
FROM dates
GROUP BY ALL
"""
