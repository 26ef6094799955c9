"""DuckDB reference SQL for the catalog queries."""

from seriesmart.queries import shared_sql as sql
from seriesmart.queries.fetching_sql import DAILY_REQUESTS


def _get_field_sql(key: str) -> str:
    lower = f"(entry -> '$.{key}')"
    upper = f"(entry -> '$.{key.upper()}')"
    return f"CASE WHEN json_type({lower}) <> 'NULL' THEN {lower} ELSE {upper} END"


_NAMED_ENTRIES = f"""(
    WITH lists AS (
        SELECT export_id, exported_at, CASE
            WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]'
            WHEN json_type(doc, '$.rows') = 'ARRAY' THEN doc -> '$.rows[*]'
            WHEN json_type(doc, '$.data') = 'ARRAY' THEN doc -> '$.data[*]'
            WHEN json_type(doc) = 'OBJECT' THEN [doc] END AS entries
        FROM (SELECT *, {sql.document("body")} AS doc FROM catalog_exports)),
    unwrapped AS (
        SELECT export_id, exported_at, unnest(entries) AS entry,
            CAST(unnest(range(len(entries))) AS INT) AS entry_pos
        FROM lists),
    fields AS (
        SELECT export_id, exported_at, entry_pos,
            CAST({_get_field_sql("series_id")} AS VARCHAR) AS id_json,
            {sql.json_string(_get_field_sql("series_name"))} AS series_name,
            {sql.json_string(_get_field_sql("source_url"))} AS source_url,
            coalesce(nullif({sql.json_string(_get_field_sql("frequency"))}, ''), 'daily') AS frequency,
            {sql.json_string(_get_field_sql("unit"))} AS unit,
            CASE WHEN json_type({_get_field_sql("active")}) = 'BOOLEAN'
                THEN CAST({_get_field_sql("active")} AS BOOLEAN) END AS switch,
            CASE WHEN json_exists(entry, '$.active') OR json_exists(entry, '$.ACTIVE')
                THEN switch ELSE true END AS active
        FROM unwrapped)
    SELECT *, TRY_CAST(trim(id_json, '"') AS BIGINT) AS series_id
    FROM fields
    WHERE regexp_full_match(id_json, '-?[0-9]+|"[0-9]+"') AND series_id <> 0)"""

_ENTRIES = f"(FROM {_NAMED_ENTRIES} WHERE source_url <> '')"

VALID_ENTRIES = f"""
SELECT export_id, entry_pos, series_id, series_name, source_url, frequency FROM {_ENTRIES}
"""

CATALOG_AFTER_REGISTRATION = f"""
SELECT * FROM series_catalog
UNION ALL
SELECT series_id, series_name, unit, frequency, 'STAT/API', source_url, active, {sql.NOW}, {sql.NOW}
FROM {_ENTRIES} ANTI JOIN series_catalog USING (series_id)
WHERE series_name IS NOT NULL AND active IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY series_id ORDER BY exported_at, export_id, entry_pos)
"""

DELETION_ROW_COUNTS = """
SELECT table_name, series_id, count(*) AS rows_before,
    count(*) FILTER (table_name = 'dm_events'
        OR series_id NOT IN (SELECT series_id FROM series_catalog WHERE NOT active)) AS rows_after
FROM (
    SELECT 'series_catalog' AS table_name, series_id FROM series_catalog
    UNION ALL SELECT 'series_raw', series_id FROM series_raw
    UNION ALL SELECT 'series_daily', series_id FROM series_daily
    UNION ALL SELECT 'dm_events', series_id FROM dm_events)
GROUP BY table_name, series_id
"""

ACTIVE_SERIES = """
SELECT series_id, series_name, source_url, frequency FROM series_catalog WHERE active
"""

UPDATED_CATALOG = f"""
WITH wanted AS (
    SELECT series_id,
        arg_max(nullif(series_name, ''), place) AS new_name,
        arg_max(nullif(source_url, ''), place) AS new_url,
        arg_max(nullif(unit, ''), place) AS new_unit,
        arg_max(switch, place) AS new_active
    FROM (SELECT *, (exported_at, export_id, entry_pos) AS place FROM {_NAMED_ENTRIES})
    GROUP BY series_id)
SELECT listed.* REPLACE (
    coalesce(new_name, series_name) AS series_name, coalesce(new_url, source_url) AS source_url,
    coalesce(new_unit, unit) AS unit, coalesce(new_active, active) AS active,
    CASE WHEN new_name <> series_name OR new_url <> source_url OR new_active <> active
        OR coalesce(new_unit, unit) IS DISTINCT FROM unit
        THEN {sql.NOW} ELSE updated_at END AS updated_at)
FROM series_catalog listed LEFT JOIN wanted USING (series_id)
"""

UPDATED_CATALOG_WITH_REQUESTS = f"""
WITH corrected AS MATERIALIZED ({UPDATED_CATALOG})
SELECT corrected.*, url AS next_url
FROM corrected LEFT JOIN ({DAILY_REQUESTS.replace("series_catalog", "corrected")}) USING (series_id)
"""
