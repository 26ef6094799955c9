"""Series catalog lookups, and parsing of series lists exported by other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    is_variant_null,
    isnull,
    lit,
    nullif,
    nullifzero,
    struct,
    to_json,
    when,
)

from seriesmart import settings
from seriesmart.functions import variants
from seriesmart.functions.text import fill_blank_text, normalize_frequency
from seriesmart.session import spread

# The mart series included in every catalog, as (id, name, unit, frequency).
DEFAULT_SERIES = (
    (settings.EXCHANGE_RATE, "EXCHANGE_RATE", settings.QUOTE_UNIT, "daily"),
    (settings.OVERNIGHT_RATE, "OVERNIGHT_RATE", settings.DAILY_RATE_UNIT, "daily"),
    (settings.POLICY_RATE, "POLICY_RATE", settings.YEARLY_RATE_UNIT, "daily"),
    (
        settings.INFLATION_SERIES_ID,
        "MONTHLY_INFLATION",
        settings.MONTHLY_RATE_UNIT,
        "monthly",
    ),
)
PLACEHOLDER_URL_TEMPLATE = "https://statistics.example/series/{series_id}/points"

# Columns that sort export entries chronologically.
ENTRY_ORDER = ("exported_at", "export_id", "entry_pos")

# Catalog columns that can be updated for an existing series.
EDITABLE_COLUMNS = ("series_name", "source_url", "unit", "active")


def build_default_series(
    spark: SparkSession, url_template: str = PLACEHOLDER_URL_TEMPLATE
) -> DataFrame:
    """Build catalog entries for the mart series, substituting ``{series_id}`` in the URL template."""
    entries = [
        struct(
            lit(series_id).cast("long").alias("series_id"),
            lit(name).alias("series_name"),
            lit(unit).alias("unit"),
            lit(frequency).alias("frequency"),
            lit(url_template.format(series_id=series_id)).alias("source_url"),
        )
        for series_id, name, unit, frequency in DEFAULT_SERIES
    ]
    return spark.tvf.inline(array(*entries))


def get_active_series(catalog: DataFrame) -> DataFrame:
    """Return the active series with the columns needed to fetch them."""
    return catalog.filter("active").select(
        "series_id", "series_name", "source_url", "frequency"
    )


def get_fetchable_series(catalog: DataFrame) -> DataFrame:
    """Return the active series that have a non-zero id and a source URL."""
    is_fetchable = (col("series_id") != 0) & (col("source_url") != "")
    frequency = fill_blank_text("frequency", settings.DEFAULT_FREQUENCY)
    return (
        get_active_series(catalog)
        .filter(is_fetchable)
        .withColumn("frequency", frequency)
    )


def filter_by_series(df: DataFrame, series: DataFrame | None) -> DataFrame:
    """Return the rows whose series is in ``series``, or all rows if ``series`` is None.

    The catalog grows with the data, so catalog joins never use a broadcast hint: Spark broadcasts
    it while it is under the size threshold, and otherwise shuffles with skew handling.
    """
    if series is None:
        return df
    return df.join(series.select("series_id"), "series_id", "left_semi")


def filter_by_unit(df: DataFrame, catalog: DataFrame, unit: str) -> DataFrame:
    """Return rows for the series, active or not, whose catalog unit is exactly ``unit``."""
    return filter_by_series(df, catalog.filter(col("unit") == unit))


def with_frequency(df: DataFrame, catalog: DataFrame, *frequencies: str) -> DataFrame:
    """Add ``frequency`` via an inner join to the catalog, filtering to ``frequencies`` if given."""
    frequency_df = catalog.select(
        "series_id", normalize_frequency("frequency").alias("frequency")
    )
    if frequencies:
        frequency_df = frequency_df.filter(col("frequency").isin(*frequencies))
    return df.join(frequency_df, "series_id")


def explode_exports(exports: DataFrame) -> DataFrame:
    """Explode each export into one row per ``entry``, with its ``entry_pos``.

    An export is a JSON array, an object with a ``rows`` or ``data`` array, or a single object. Any
    other body produces one row at ``WHOLE_BODY_POS``, with its text in ``bad_body``.
    """
    entries = coalesce(
        *(variants.items("document", path) for path in ("$", "$.rows", "$.data")),
        when(variants.is_object("document"), array("document")),
    )
    parsed_df = variants.with_parsed_json(spread(exports, "export_id"), "body")
    return variants.explode_items(parsed_df.withColumn("document", entries), "entry")


def parse_entries(exports: DataFrame) -> DataFrame:
    """Parse export entries into catalog columns, with a rejection ``reason`` for invalid ones.

    Each field is read from its lowercase key, falling back to the uppercase key if that is missing
    or null. ``active`` defaults to true if omitted, and is null for any non-boolean value.
    """
    is_active_omitted = coalesce(
        *(variants.get_field("entry", key) for key in ("active", "ACTIVE"))
    ).isNull()
    columns = ("series_id", "series_name", "source_url", "frequency", "unit", "active")
    raw_df = explode_exports(exports).withColumns(
        {name: _get_field_with_uppercase_fallback(name) for name in columns}
    )
    typed_df = raw_df.withColumns(
        {
            "series_id": _parse_series_id(col("series_id")),
            **{name: variants.string_value(col(name)) for name in columns[1:-1]},
            "active": when(is_active_omitted, True).otherwise(
                variants.boolean_value(col("active"))
            ),
        }
    )
    reason = (
        when(col("entry_pos") == variants.WHOLE_BODY_POS, "bad_body")
        .when(~variants.is_object("entry"), "not_object")
        .when(isnull("series_id"), "bad_series_id")
        .when(coalesce("source_url", lit("")) == "", "no_source_url")
    )
    return typed_df.withColumns(
        {
            "frequency": fill_blank_text("frequency", settings.DEFAULT_FREQUENCY),
            "reason": reason,
            "original_json": coalesce("bad_body", to_json("entry")),
        }
    ).drop("entry", "bad_body")


def validate_entries(entries: DataFrame) -> DataFrame:
    """Also set a rejection ``reason`` on entries that can be fetched but not stored in the catalog."""
    rejection_reason = when(isnull("series_name"), "no_series_name").when(
        isnull("active"), "bad_active"
    )
    return entries.withColumn("reason", coalesce("reason", rejection_reason))


def get_requested_changes(exports: DataFrame) -> DataFrame:
    """Return the latest value of each of ``EDITABLE_COLUMNS`` per exported series, or null if unset.

    Text columns accept only non-empty JSON strings, and ``active`` accepts only JSON booleans.
    """

    def latest_non_null(name: str) -> Column:
        text = nullif(variants.string_value(col(name)), lit(""))
        value = variants.boolean_value(col(name)) if name == "active" else text
        candidate = when(value.isNotNull(), struct(*ENTRY_ORDER, value.alias("value")))
        return F.max(candidate)["value"].alias(name)

    fields = {
        name: _get_field_with_uppercase_fallback(name)
        for name in ("series_id", *EDITABLE_COLUMNS)
    }
    entries_df = explode_exports(exports).withColumns(fields)
    by_series = entries_df.groupBy(
        _parse_series_id(col("series_id")).alias("series_id")
    )
    return by_series.agg(*map(latest_non_null, EDITABLE_COLUMNS)).dropna(
        subset="series_id"
    )


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` and return only the modified rows. Null or absent values are ignored."""
    columns = [name for name in EDITABLE_COLUMNS if name in changes.columns]
    updates_df = changes.select(
        "series_id", struct("series_id", *columns).alias("wanted")
    )
    new_values = {name: coalesce(f"wanted.{name}", name) for name in columns}
    change_flags = array(
        *(~value.eqNullSafe(col(name)) for name, value in new_values.items())
    )
    changed_df = catalog.join(updates_df, "series_id").filter(
        array_max(change_flags).cast("boolean")
    )
    return changed_df.withColumns(new_values).drop("wanted")


def _get_field_with_uppercase_fallback(key: str) -> Column:
    lowercase_value = variants.get_field("entry", key)
    non_null_value = when(~is_variant_null(lowercase_value), lowercase_value)
    return coalesce(non_null_value, variants.get_field("entry", key.upper()))


def _parse_series_id(value: Column) -> Column:
    """Parse a non-zero 64-bit integer from a JSON number or a string of digits."""
    text = variants.stringify(value)
    is_string = variants.string_value(value).isNotNull()
    is_integer = text.rlike(r"\A-?[0-9]+\z") & ~(is_string & text.startswith("-"))
    return nullifzero(when(is_integer, text.try_cast("long")))
