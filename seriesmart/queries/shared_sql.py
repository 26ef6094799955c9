"""Reusable DuckDB SQL fragments for building the queries' expected results."""

from collections.abc import Callable

NOW = "TIMESTAMPTZ '2025-07-01 10:30:00+00'"
LAST_YEAR = "ref_date BETWEEN DATE '2024-07-01' AND DATE '2025-07-01'"
SINCE_2015 = "ref_date BETWEEN DATE '2015-01-01' AND DATE '2025-07-01'"
IS_COMPLETE = "series_id IS NOT NULL AND ref_date IS NOT NULL AND value_raw IS NOT NULL"
MEASURES = "selic_meta_aa, selic_diaria_ad, usd_brl_ptax, ipca_mm, ipca_12m"
EVENT_COLUMNS = "ref_date, series_id, event_type, event_value, zscore, details"
FREQUENCY = "lower(coalesce(nullif(frequency, ''), 'daily'))"
SERIES_WINDOW = "PARTITION BY series_id ORDER BY ref_date"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_decimal_comma(text: str) -> str:
    """Normalize decimal-comma text to a standard numeric literal."""
    without_thousands_sep = trim_whitespace(f"replace({text}, '.', '')")
    return f"regexp_replace({without_thousands_sep}, ',', '.')"


def is_number(literal: str) -> str:
    """Check whether a literal is a well-formed number."""
    return f"regexp_full_match({literal}, '{_NUMBER_PATTERN}')"


def decimal(literal: str) -> str:
    """Cast a numeric literal to DECIMAL(18, 6), or null if invalid."""
    return (
        f"CASE WHEN {is_number(literal)} THEN TRY_CAST({literal} AS DECIMAL(18, 6)) END"
    )


def comma_number(text: str) -> str:
    """Parse decimal-comma text as a decimal, or null if invalid. Blank text parses as zero."""
    literal = normalize_decimal_comma(text)
    return f"CASE WHEN {literal} = '' THEN 0 ELSE {decimal(literal)} END"


def dot_number(text: str) -> str:
    """Parse decimal-point text as a decimal, or null if invalid."""
    return decimal(trim_whitespace(text))


def parse_day_first_date(text: str) -> str:
    """Parse day/month/year text as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END"""


def parse_iso_date(text: str) -> str:
    """Parse zero-padded yyyy-MM-dd text as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN TRY_CAST({text} AS DATE) END"""


def document(text: str) -> str:
    """Parse text as JSON, or null if invalid."""
    return f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def json_string(value: str) -> str:
    """Extract the text of a JSON string, or null for any other JSON type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_text(value: str) -> str:
    """Convert any JSON value to text, with numbers in their shortest form."""
    return rf"coalesce({json_string(value)}, regexp_replace(CAST({value} AS VARCHAR), '\.0$', ''))"


def units(value: str) -> str:
    """Scale a decimal to an integer number of millionths."""
    return f"CAST(CAST({value} AS DECIMAL(30, 6)) * 1000000 AS HUGEINT)"


def divide_as_millionths(numerator: str, denominator: str) -> str:
    """Divide two integers, round half away from zero, and interpret the result as millionths."""
    abs_quotient = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"CAST(sign({numerator}) * sign({denominator}) * ({abs_quotient}) AS DECIMAL(30, 0)) * 0.000001"


def filter_by_unit(unit: str) -> str:
    """Filter silver to the series with the given catalog unit."""
    return f"""(SELECT * FROM series_daily
        WHERE series_id IN (SELECT series_id FROM series_catalog WHERE unit = '{unit}'))"""


def with_previous_observation(relation: str = "series_daily") -> str:
    """Add the date and value of the previous observation in the same series."""
    return f"""(SELECT *, lag(ref_date) OVER w AS previous_date,
            lag(value_num) OVER w AS previous_value
        FROM {relation} WINDOW w AS ({SERIES_WINDOW}))"""


VALUE_DELTA = f"({units('value_num')} - {units('previous_value')})"
PCT_CHANGE_DENOMINATOR = f"nullif({units('previous_value')}, 0)"
PCT_CHANGE = f"100 * {VALUE_DELTA} / {PCT_CHANGE_DENOMINATOR}"
IS_SPIKE = f"40 * abs({VALUE_DELTA}) >= abs({PCT_CHANGE_DENOMINATOR})"
SPIKE_TYPE = f"CASE WHEN sign({VALUE_DELTA}) = sign({PCT_CHANGE_DENOMINATOR}) THEN 'SPIKE_UP' ELSE 'SPIKE_DOWN' END"


def detect_spikes(lagged_rows: str) -> str:
    """Select rows whose percent change reaches the spike threshold and add the event columns."""
    pct_change = divide_as_millionths(
        f"100000000 * {VALUE_DELTA}", PCT_CHANGE_DENOMINATOR
    )
    return f"""(SELECT *, {SPIKE_TYPE} AS event_type, value_num AS event_value,
            TRY_CAST({pct_change} AS DECIMAL(18, 6)) AS zscore,
            '{{"pct_change":' || {pct_change} || '}}' AS details
        FROM {lagged_rows} WHERE {IS_SPIKE})"""


def detect_level_changes(lagged_rows: str) -> str:
    """Select rows whose value differs from the previous value and add the event columns."""
    return f"""(SELECT *, 'POLICY_CHANGE' AS event_type, value_num AS event_value,
            CAST(NULL AS DECIMAL(18, 6)) AS zscore,
            '{{"previous":' || previous_value || ',"current":' || value_num || '}}' AS details
        FROM {lagged_rows} WHERE value_num <> previous_value)"""


def detect_change_events(lagged_rows: str, is_policy_rate: str) -> str:
    """Detect level changes in policy rates and spikes in all other series."""
    return f"""(SELECT * FROM {detect_level_changes(lagged_rows)} WHERE {is_policy_rate}
        UNION ALL SELECT * FROM {detect_spikes(lagged_rows)} WHERE NOT ({is_policy_rate}))"""


def select_catalog_events(lagged_rows: str) -> str:
    """Select change events for active series, treating annual rates as policy rates."""
    is_yearly_rate = (
        "series_id IN (SELECT series_id FROM series_catalog WHERE unit = '% per year')"
    )
    return f"""(SELECT * FROM {detect_change_events(lagged_rows, is_yearly_rate)}
        WHERE series_id IN (SELECT series_id FROM series_catalog WHERE active))"""


def select_new_events(events: str) -> str:
    """Select events not yet in the events table, stamped with the run time and without ids."""
    return f"""SELECT {EVENT_COLUMNS}, {NOW} AS created_at
        FROM {events} ANTI JOIN dm_events USING (series_id, ref_date, event_type)"""


PARSED_RESPONSES = (
    f"(SELECT *, {document('body')} AS doc FROM api_responses WHERE http_status = 200)"
)

RESPONSE_ELEMENTS = f"""(
    SELECT *, {parse_day_first_date("date_text")} AS ref_date, {json_text("valor")} AS value_raw
    FROM (
        SELECT *, {json_string("element -> '$.data'")} AS date_text, element -> '$.valor' AS valor
        FROM (
            SELECT response_id, request_id, fetched_at, unnest(doc -> '$[*]') AS element,
                CAST(unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS INT) AS element_pos
            FROM {PARSED_RESPONSES} WHERE json_type(doc) = 'ARRAY')))"""

OBSERVATIONS = rf"""(
    SELECT *, regexp_replace(json_object('data', date_text, 'valor', valor), '\.0}}$', '}}')
        AS payload_json
    FROM {RESPONSE_ELEMENTS} JOIN fetch_requests USING (request_id)
    WHERE ref_date IS NOT NULL AND value_raw IS NOT NULL)"""


def select_latest_observations(condition: str) -> str:
    """Select the latest landed observation matching ``condition`` per active series and date."""
    return f"""(SELECT * FROM {OBSERVATIONS}
        WHERE series_id IN (SELECT series_id FROM series_catalog WHERE active) AND {condition}
        QUALIFY 1 = row_number() OVER (PARTITION BY series_id, ref_date
            ORDER BY fetched_at DESC, response_id DESC, element_pos DESC))"""


def select_bronze_after_ingest(bronze: str, condition: str = "true") -> str:
    """Select the expected bronze rows after the ingest stage."""
    return f"""(WITH batch AS {select_latest_observations(condition)}
        SELECT * FROM {bronze} ANTI JOIN batch USING (series_id, ref_date)
        UNION ALL
        SELECT series_id, ref_date, batch.value_raw, batch.payload_json,
            coalesce(old.source, 'STAT/API'), {NOW}
        FROM batch LEFT JOIN {bronze} old USING (series_id, ref_date))"""


def select_typed_bronze(
    bronze: str, parse_number: Callable[[str], str] = comma_number
) -> str:
    """Convert bronze rows of cataloged series to the silver schema, keeping unparseable rows."""
    return f"""(SELECT series_id, series_name, ref_date, {parse_number("value_raw")} AS value_num,
            coalesce(unit, '') AS unit, coalesce(nullif(b.source, ''), 'STAT/API') AS source,
            {NOW} AS load_ts
        FROM {bronze} b JOIN series_catalog USING (series_id))"""


def select_silver_after_refine(bronze: str, silver: str) -> str:
    """Select the expected silver rows after the refine stage."""
    return f"""(SELECT * FROM {silver}
        UNION ALL
        SELECT * FROM {select_typed_bronze(bronze)} ANTI JOIN {silver} USING (series_id, ref_date)
        WHERE value_num IS NOT NULL)"""


def select_rolling_inflation_sums(silver: str = "series_daily") -> str:
    """Select the 12-row rolling sum and row count for each date of the inflation series."""
    return f"""(SELECT ref_date, sum(value_num) OVER w AS total, count(*) OVER w AS figures
        FROM {silver} WHERE series_id = 433 WINDOW w AS (ORDER BY ref_date ROWS 11 PRECEDING))"""


def select_mart_measures(silver: str) -> str:
    """Left-join the five mart measures onto silver's distinct dates."""
    columns = {
        432: "selic_meta_aa",
        11: "selic_diaria_ad",
        1: "usd_brl_ptax",
        433: "ipca_mm",
    }
    joins = "".join(
        f"""LEFT JOIN (SELECT ref_date, value_num AS {name} FROM {silver}
            WHERE series_id = {series_id}) USING (ref_date) """
        for series_id, name in columns.items()
    )
    return f"""(SELECT * EXCLUDE (total, figures), TRY_CAST(total AS DECIMAL(18, 6)) AS ipca_12m
        FROM (SELECT DISTINCT ref_date FROM {silver}) {joins}
        LEFT JOIN {select_rolling_inflation_sums(silver)} USING (ref_date))"""


def select_mart_after_rebuild(silver: str, mart: str) -> str:
    """Select the expected mart rows after the mart stage."""
    return f"""(SELECT * FROM {mart} ANTI JOIN {silver} USING (ref_date)
        UNION ALL SELECT *, {NOW} FROM {select_mart_measures(silver)})"""


def unpivot_mart_rates(mart: str) -> str:
    """Unpivot the mart's exchange rate and policy rate to long format."""
    return f"""(SELECT * FROM (
            SELECT 1::BIGINT AS series_id, ref_date, usd_brl_ptax AS value_num FROM {mart}
            UNION ALL SELECT 432, ref_date, selic_meta_aa FROM {mart})
        WHERE value_num IS NOT NULL)"""


def newest(relation: str) -> str:
    """Select the latest row for each series."""
    return f"""(SELECT * FROM {relation}
        QUALIFY ref_date = max(ref_date) OVER (PARTITION BY series_id))"""


def select_new_mart_alerts(mart: str) -> str:
    """Select the events that the alert stage is expected to insert."""
    return select_new_events(
        detect_change_events(
            newest(with_previous_observation(unpivot_mart_rates(mart))),
            "series_id = 432",
        )
    )
