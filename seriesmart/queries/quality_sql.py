"""DuckDB SQL for the expected results of the data-quality queries."""

from seriesmart.queries import shared_sql as sql

CONSTRAINT_VIOLATIONS = f"""
SELECT 'observation_feed' AS table_name, arrival_id AS row_id, 'series_id_null' AS rule_name
FROM observation_feed WHERE series_id IS NULL
UNION SELECT 'observation_feed', arrival_id, 'ref_date_null'
FROM observation_feed WHERE ref_date IS NULL
UNION SELECT 'observation_feed', arrival_id, 'value_raw_null'
FROM observation_feed WHERE value_raw IS NULL
UNION SELECT 'observation_feed', arrival_id, 'source_null'
FROM observation_feed WHERE source IS NULL
UNION SELECT 'observation_feed', arrival_id, 'value_out_of_range'
FROM observation_feed
WHERE {sql.is_number(sql.normalize_decimal_comma("value_raw"))} AND {sql.comma_number("value_raw")} IS NULL
UNION SELECT 'run_log', run_id, 'status_not_allowed'
FROM run_log WHERE status NOT IN ('SUCCESS', 'ERROR', 'WARN')
UNION SELECT 'dm_events', event_id, 'event_type_not_allowed'
FROM dm_events WHERE event_type NOT IN ('SPIKE_UP', 'SPIKE_DOWN', 'CROSS_MM', 'POLICY_CHANGE')
"""

DUPLICATE_KEYS = """
SELECT series_id, ref_date, count(*) AS row_count, count(DISTINCT arrival_id) AS arrival_count,
    count(DISTINCT value_raw) AS value_count, value_count > 1 AS conflicting
FROM observation_feed
WHERE series_id IS NOT NULL AND ref_date IS NOT NULL
GROUP BY series_id, ref_date
HAVING row_count > 1
"""

ORPHAN_SERIES = """
SELECT table_name, series_id, count(*) AS row_count,
    min(ref_date) AS first_date, max(ref_date) AS last_date
FROM (
    SELECT 'series_raw' AS table_name, series_id, ref_date FROM series_raw
    UNION ALL SELECT 'series_daily', series_id, ref_date FROM series_daily
    UNION ALL SELECT 'observation_feed', series_id, ref_date FROM observation_feed)
ANTI JOIN series_catalog USING (series_id)
WHERE series_id IS NOT NULL
GROUP BY ALL
"""

COVERAGE = """
SELECT series_id, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS n
FROM series_raw
GROUP BY ALL
"""

PAYLOAD_MISMATCHES = f"""
WITH parsed AS (
    SELECT *, {sql.parse_day_first_date("(doc ->> '$.data')")} AS payload_date,
        CASE WHEN json_exists(doc, '$.data') THEN {sql.json_text("(doc -> '$.valor')")} END
            AS payload_value
    FROM (SELECT *, {sql.document("payload_json")} AS doc FROM series_raw))
SELECT series_id, ref_date,
    CASE WHEN payload_json IS NULL THEN 'missing'
        WHEN payload_value IS NULL THEN 'malformed'
        WHEN payload_date IS DISTINCT FROM ref_date THEN 'date_differs'
        WHEN payload_value <> value_raw THEN 'value_differs' END AS problem,
    value_raw, payload_value
FROM parsed
WHERE problem IS NOT NULL
"""

NUMBER_FORMATS = rf"""
WITH shapes AS (
    SELECT series_id, {sql.trim_whitespace("value_raw")} AS text, regexp_replace(text, '^[+-]', '') AS bare,
        CASE WHEN replace(text, '.', '') = '' THEN 'blank'
            WHEN regexp_full_match(bare, '\d+') THEN 'plain'
            WHEN regexp_full_match(bare, '[1-9]\d?\d?(\.\d\d\d)+') THEN 'grouped'
            WHEN regexp_full_match(bare, '\d+\.\d+') THEN 'dot'
            WHEN regexp_full_match(bare, '(\d+|[1-9]\d?\d?(\.\d\d\d)+),\d+') THEN 'comma'
            ELSE 'other' END AS shape
    FROM series_raw)
SELECT series_id,
    count(*) FILTER (shape = 'blank') AS blank_rows,
    count(*) FILTER (shape = 'plain') AS plain_rows,
    count(*) FILTER (shape = 'grouped') AS grouped_rows,
    count(*) FILTER (shape = 'dot') AS dot_rows,
    count(*) FILTER (shape = 'comma') AS comma_rows,
    count(*) FILTER (shape = 'other') AS other_rows,
    dot_rows > comma_rows AS suspect
FROM shapes
GROUP BY series_id
"""

LAYER_DIFFERENCES = f"""
WITH keys AS (
    SELECT series_id, value_num,
        CAST({sql.comma_number("value_raw")} AS DECIMAL(38, 6)) AS raw_value,
        CASE WHEN value_raw IS NULL THEN 'silver_only'
            WHEN value_num IS NULL AND raw_value IS NULL THEN 'unreadable'
            WHEN value_num IS NULL THEN 'pending'
            WHEN value_num = raw_value THEN 'equal'
            ELSE 'revised' END AS kind
    FROM series_raw FULL JOIN series_daily USING (series_id, ref_date))
SELECT series_id, series_id IN (SELECT series_id FROM series_catalog) AS listed,
    count(*) FILTER (kind = 'equal') AS equal_rows,
    count(*) FILTER (kind = 'revised') AS revised_rows,
    count(*) FILTER (kind = 'pending') AS pending_rows,
    count(*) FILTER (kind = 'unreadable') AS unreadable_rows,
    count(*) FILTER (kind = 'silver_only') AS silver_only_rows,
    max(abs(raw_value - value_num)) FILTER (kind = 'revised') AS largest_revision
FROM keys
GROUP BY series_id
"""

FRESHNESS = f"""
WITH dated AS (SELECT *, max({sql.utc_day("ingested_at")}) OVER () AS check_day FROM series_raw),
newest AS (
    SELECT series_id, max(ref_date) AS last_date, CAST(min(check_day - ref_date) AS INT) AS age_days
    FROM dated WHERE ref_date <= check_day GROUP BY ALL),
limits AS (
    SELECT series_id, CASE {sql.FREQUENCY} WHEN 'daily' THEN 7 WHEN 'weekly' THEN 21
        WHEN 'monthly' THEN 100 WHEN 'quarterly' THEN 280 WHEN 'yearly' THEN 900 END AS allowed
    FROM series_catalog WHERE active)
SELECT series_id, last_date, age_days,
    CASE WHEN last_date IS NULL THEN 'no_data' WHEN allowed IS NULL THEN 'unknown_frequency'
        WHEN age_days > allowed THEN 'stale' ELSE 'fresh' END AS freshness
FROM limits LEFT JOIN newest USING (series_id)
"""

GAPS = f"""
SELECT series_id, previous_date AS date_before, ref_date AS date_after,
    CAST(CASE {sql.FREQUENCY}
        WHEN 'daily' THEN len(list_filter(
            range(previous_date + 1, ref_date, INTERVAL 1 DAY), lambda day: isodow(day) <= 5))
        WHEN 'weekly' THEN date_diff(
            'day', date_trunc('week', previous_date), date_trunc('week', ref_date)) // 7 - 1
        WHEN 'monthly' THEN date_diff('month', previous_date, ref_date) - 1
        WHEN 'quarterly' THEN date_diff('quarter', previous_date, ref_date) - 1
        WHEN 'yearly' THEN date_diff('year', previous_date, ref_date) - 1
    END AS INT) AS missing_periods
FROM {sql.with_previous_observation()} JOIN series_catalog USING (series_id)
WHERE missing_periods > 0
"""

REVALIDATED_EVENTS = f"""
SELECT event_id, event_type, value_num AS silver_value, previous_value,
    CASE WHEN value_num IS NULL THEN 'no_observation'
        WHEN (CASE WHEN event_type = 'POLICY_CHANGE' THEN value_num <> previous_value
            ELSE {sql.IS_SPIKE} AND event_type = {sql.SPIKE_TYPE} END) IS NOT true
            THEN 'not_supported'
        WHEN event_value IS DISTINCT FROM value_num THEN 'value_differs'
        ELSE 'confirmed' END AS verdict
FROM dm_events LEFT JOIN {sql.with_previous_observation()} USING (series_id, ref_date)
WHERE event_type IN ('SPIKE_UP', 'SPIKE_DOWN', 'POLICY_CHANGE')
"""

PENDING_ROWS = f"""
SELECT series_id, ref_date, series_name,
    CASE WHEN active IS NOT NULL THEN coalesce(unit, '') END AS unit,
    coalesce(nullif(series_raw.source, ''), 'STAT/API') AS source,
    value_raw,
    {sql.comma_number("value_raw")} AS value_num,
    CASE WHEN active IS NULL THEN 'unlisted' WHEN value_num IS NULL THEN 'unreadable' END AS reason
FROM series_raw
ANTI JOIN series_daily USING (series_id, ref_date)
LEFT JOIN series_catalog USING (series_id)
"""
