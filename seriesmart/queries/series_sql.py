"""DuckDB SQL for the expected results of the time-series queries."""

from seriesmart.queries import shared_sql as sql

PIVOT = f"""
SELECT * EXCLUDE (ipca_12m)
FROM {sql.select_mart_measures("series_daily")}
JOIN (SELECT ref_date, count(*) AS series_count FROM series_daily GROUP BY ALL) USING (ref_date)
"""

ROLLING_SUMS = f"""
SELECT series_id, ref_date, value_num, sum(value_num) OVER w AS rolling_sum,
    CAST(count(*) OVER w AS INT) AS window_rows, min(ref_date) OVER w AS window_start
FROM series_daily
WINDOW w AS ({sql.SERIES_WINDOW} ROWS 11 PRECEDING)
"""

CHANGES = f"""
SELECT series_id, ref_date, value_num, previous_date, previous_value, {sql.PCT_CHANGE} AS pct_change
FROM {sql.with_previous_observation()}
"""

FILLED_SERIES = """
WITH spine AS (
    SELECT ref_date, row_number() OVER (ORDER BY ref_date) AS place
    FROM (SELECT DISTINCT ref_date FROM series_daily)),
carried AS (
    SELECT series_id, value_num, ref_date AS observed_date, place, unnest(range(8)) AS rows_back
    FROM series_daily JOIN spine USING (ref_date))
SELECT series_id, ref_date, arg_min(value_num, rows_back) AS value_ff,
    max(observed_date) AS observed_date, CAST(min(rows_back) AS INT) AS rows_back
FROM carried JOIN spine ON spine.place = carried.place + rows_back
GROUP BY ALL
"""

LATEST_ROWS = f"""
SELECT series_id, series_name, unit, ref_date, value_num, previous_date, previous_value,
    CAST(value_num AS DECIMAL(38, 6)) - previous_value AS difference
FROM {sql.newest(sql.with_previous_observation())}
"""

MONTHLY_BARS = f"""
WITH bars AS (
    SELECT series_id, CAST(date_trunc('month', ref_date) AS DATE) AS month_start, count(*) AS n,
        arg_min(value_num, ref_date) AS open_value, arg_max(value_num, ref_date) AS close_value,
        min(value_num) AS low_value, max(value_num) AS high_value,
        CAST({sql.divide_as_millionths(sql.units("sum(value_num)"), "count(*)")} AS DECIMAL(18, 6))
            AS mean_value
    FROM series_daily GROUP BY ALL)
SELECT bars.*, CAST(bars.close_value AS DECIMAL(38, 6)) - earlier.close_value AS year_change
FROM bars LEFT JOIN bars earlier
    ON earlier.series_id = bars.series_id
    AND earlier.month_start = bars.month_start - INTERVAL 1 YEAR
"""

COMPOUNDED_RATES = f"""
WITH months AS (
    SELECT series_id, CAST(date_trunc('month', ref_date) AS DATE) AS month_start,
        arg_max(value_num, ref_date) AS rate
    FROM {sql.filter_by_unit("% per month")} GROUP BY ALL)
SELECT series_id, month_start, CAST(count(*) OVER w AS INT) AS months_found,
    sum(rate) OVER w AS plain_sum,
    CASE WHEN count(*) OVER w = 12 THEN 100 * product(1 + rate / 100) OVER w - 100 END
        AS compounded_pct
FROM months
WINDOW w AS (PARTITION BY series_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
"""

CONVERTED_AMOUNTS = f"""
SELECT amounts.series_id, amounts.ref_date, amounts.value_num,
    max(rates.ref_date) AS rate_date, arg_max(rates.value_num, rates.ref_date) AS rate,
    amounts.value_num / rate AS converted
FROM {sql.filter_by_unit("LCU million")} amounts
LEFT JOIN (SELECT * FROM series_daily WHERE series_id = 1 AND value_num > 0) rates
    ON rates.ref_date BETWEEN amounts.ref_date - 7 AND amounts.ref_date
GROUP BY amounts.series_id, amounts.ref_date, amounts.value_num
"""

REAL_RATES = f"""
SELECT series_id, rates.ref_date, value_num AS nominal_rate,
    max(sums.ref_date) AS inflation_date, arg_max(total, sums.ref_date) AS inflation,
    100 * (value_num - inflation) / nullif(100 + inflation, 0) AS real_rate
FROM {sql.filter_by_unit("% per year")} rates
LEFT JOIN (SELECT * FROM {sql.select_rolling_inflation_sums()} WHERE figures = 12) sums
    ON sums.ref_date BETWEEN rates.ref_date - 92 AND rates.ref_date
GROUP BY series_id, rates.ref_date, value_num
"""

SILVER_ON_BRONZE_DATES = f"""
SELECT * EXCLUDE (ipca_12m)
FROM (SELECT DISTINCT ref_date FROM series_raw)
LEFT JOIN {sql.select_mart_measures("series_daily")} USING (ref_date)
"""
