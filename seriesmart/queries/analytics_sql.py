"""DuckDB reference SQL for the analytics queries that can be expressed in SQL.

For approximations and models, the SQL returns the exact inputs that the tests validate against.
"""

from seriesmart.queries import shared_sql as sql

ZSCORE_OUTLIERS = f"""
SELECT series_id, ref_date, value_num, avg(units) OVER w / 1e6 AS baseline_mean,
    sqrt((20 * sum(units * units) OVER w - sum(units) OVER w * sum(units) OVER w) / 380) / 1e6
        AS baseline_sd,
    (20 * units - sum(units) OVER w) / 20e6 / nullif(baseline_sd, 0) AS zscore
FROM (SELECT *, {sql.units("value_num")} AS units FROM series_daily)
WINDOW w AS ({sql.SERIES_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND min(value_num) OVER w < max(value_num) OVER w AND abs(zscore) >= 3
"""

CORRELATIONS = f"""
WITH changes AS (
    SELECT series_id, ref_date, previous_date, {sql.PCT_CHANGE} AS pct
    FROM {sql.with_previous_observation()} WHERE 2 * abs({sql.VALUE_DELTA}) <= abs({sql.PCT_CHANGE_DENOMINATOR}))
SELECT series_id, pairs, CASE WHEN varies THEN correlation END AS correlation,
    CASE WHEN varies THEN beta END AS beta
FROM (
    SELECT y.series_id, count(*) AS pairs, corr(y.pct, x.pct) AS correlation,
        regr_slope(y.pct, x.pct) AS beta,
        min(x.pct) < max(x.pct) AND min(y.pct) < max(y.pct) AS varies
    FROM changes x JOIN changes y USING (ref_date, previous_date)
    WHERE x.series_id = 1 AND y.series_id <> 1
    GROUP BY y.series_id)
WHERE pairs >= 30
"""

SMOOTHED = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT series_id, ref_date, value_num, row_number() OVER ({sql.SERIES_WINDOW}) AS place
    FROM series_daily),
line AS (
    SELECT *, CAST(value_num AS DOUBLE) AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT numbered.*, 0.1 * CAST(numbered.value_num AS DOUBLE) + 0.9 * smoothed
    FROM line JOIN numbered
        ON numbered.series_id = line.series_id AND numbered.place = line.place + 1)
SELECT * EXCLUDE (place) FROM line
"""

REISSUE_GROUPS = """
WITH RECURSIVE years AS MATERIALIZED (
    SELECT series_id, string_agg(ref_date || '=' || value_num ORDER BY ref_date) AS content
    FROM series_daily GROUP BY series_id, year(ref_date) HAVING count(DISTINCT value_num) >= 10),
reach AS (
    SELECT DISTINCT series_id, series_id AS other FROM series_daily
    UNION
    SELECT reach.series_id, copy.series_id
    FROM reach JOIN years ON years.series_id = other JOIN years copy USING (content))
SELECT reach.series_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    min(ref_date) AS first_date, max(ref_date) AS last_date
FROM reach JOIN series_daily ON series_daily.series_id = other
GROUP BY reach.series_id
"""

SPLICED_SERIES = f"""
SELECT group_id, ref_date, series_id, value_num, count(*) OVER w AS issues,
    count(DISTINCT value_num) OVER w > 1 AS disputed
FROM series_daily JOIN ({REISSUE_GROUPS}) USING (series_id)
WHERE group_size > 1
WINDOW w AS (PARTITION BY group_id, ref_date)
QUALIFY series_id = max(series_id) OVER w
"""

ABS_CHANGES_BY_UNIT = f"""
SELECT unit, list(abs({sql.PCT_CHANGE})) FROM {sql.with_previous_observation()} WHERE previous_value <> 0 GROUP BY unit
"""

LAGS_BY_FREQUENCY = f"""
WITH lags AS (
    SELECT series_id, {sql.utc_day("min(received_at)")} - ref_date AS lag_days
    FROM observation_feed
    WHERE {sql.IS_COMPLETE}
        AND ref_date >= (SELECT {sql.utc_day("min(received_at)")} FROM observation_feed)
    GROUP BY series_id, ref_date)
SELECT {sql.FREQUENCY}, list(lag_days)
FROM lags JOIN series_catalog USING (series_id)
WHERE lag_days >= 0
GROUP BY ALL
"""

DISTINCT_COUNTS = f"""
WITH periods AS (
    SELECT series_id, ref_date, CAST({sql.utc_day("received_at")} AS VARCHAR) AS day,
        unnest([day, left(day, 7), 'all']) AS period
    FROM observation_feed WHERE series_id IS NOT NULL AND ref_date IS NOT NULL)
SELECT period, count(*), count(DISTINCT series_id), count(DISTINCT (series_id, ref_date))
FROM periods
GROUP BY period
"""

HOLDOUT_ROWS = f"""
WITH numbered AS (
    SELECT series_id, ref_date, value_num, count(*) OVER (PARTITION BY series_id) AS length,
        CAST(row_number() OVER ({sql.SERIES_WINDOW}) - length + 6 AS INT) AS horizon
    FROM series_daily JOIN series_catalog USING (series_id) WHERE lower(frequency) = 'monthly')
SELECT series_id, held.ref_date, held.horizon, held.value_num AS actual, known.value_num AS naive
FROM numbered held JOIN numbered known USING (series_id)
WHERE held.length >= 48 AND held.horizon > 0 AND known.horizon = 0
"""

SPIKE_LABELS = f"""
SELECT series_id, ref_date, {sql.IS_SPIKE} AS is_spike
FROM {sql.with_previous_observation(sql.filter_by_unit("LCU per unit"))}
QUALIFY row_number() OVER ({sql.SERIES_WINDOW}) > 20 AND previous_value <> 0
"""

MONTHLY_MEDIANS = f"""
SELECT series_id, list(middle ORDER BY month)
FROM (
    SELECT series_id, month(ref_date) AS month, median(CAST(value_num AS DECIMAL(20, 7))) AS middle
    FROM {sql.filter_by_unit("% per month")} GROUP BY ALL)
GROUP BY series_id
HAVING count(*) = 12 AND min(middle) < max(middle)
"""
