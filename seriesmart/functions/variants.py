"""Parse semi-structured JSON using Spark's variant type.

Unlike ``from_json``, variants preserve each value's JSON type, distinguish a null from a missing
key, and don't reject an entire array because one element has a different schema.
"""

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from seriesmart.functions.outsize_json import build_placeholders
from seriesmart.session import configure_session, register_pickle_by_value

# Element position reported for a body that can't be parsed as an array.
WHOLE_BODY_POS = -1

# Randomly generated per process so it can't collide with input data.
_SENTINEL_KEY = f"m{uuid4().hex}"

# Matches a value that is, or may contain, a number beyond Spark's precision or range.
_INEXACT_VALUE_PATTERN = r'"valor"\s*+:\s*+(?:[\[{]|[-0-9.]{38}|[-0-9.]{16,}+[eE]|[-0-9.]++[eE][-+]?[0-9]{2})'

# Enough optional decimal places to format the smallest double.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def with_parsed_json(
    df: DataFrame, text: Column | str, output_col: str = "document"
) -> DataFrame:
    """Parse ``text`` into the variant ``output_col``; null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which is the second element only if nothing else follows.
    """
    configure_session(df.sparkSession)
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_KEY}"]')))
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _SENTINEL_KEY
    document = when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, wrapped).withColumn(output_col, document)


def with_observations(df: DataFrame, body: Column) -> DataFrame:
    """Parse a response ``body`` into the array column ``document``; null if it isn't a JSON array.

    Only bodies that Spark's parser rejects or would round are sent to Python; see ``outsize_json``.
    """

    def parse_bodies(bodies: pa.Array) -> pa.Array:
        elements = [
            text and build_placeholders(text, _SENTINEL_KEY)
            for text in bodies.to_pylist()
        ]
        return pa.array(elements, pa.list_(pa.string()))

    register_pickle_by_value()
    could_be_array = when(isnull("document"), body.contains("]"))
    needs_fallback = could_be_array.otherwise(body.rlike(_INEXACT_VALUE_PATTERN))
    placeholders = arrow_udf(parse_bodies, "array<string>")(when(needs_fallback, body))
    document = coalesce(
        transform(placeholders, lambda text: try_parse_json(text)), "document"
    )
    parsed_df = with_parsed_json(df, body).withColumn("document", items("document"))
    return parsed_df.withColumn("document", document)


def get_original_json(element: Column | str, key: str) -> Column:
    """Return a placeholder's original ``element`` or ``valor`` JSON; null for non-placeholders."""
    return try_variant_get(element, f"$.{_SENTINEL_KEY}.{key}", "string")


def explode_items(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the ``document`` array, parsed from ``body``, into one row per element.

    Each element goes in ``output_col`` and its position in ``<output_col>_pos``. A null array
    produces one row at ``WHOLE_BODY_POS`` with the raw text in ``bad_body``; an empty array
    produces no rows.
    """
    is_malformed = isnull("document")
    # Drop valid bodies before exploding to avoid copying them once per element.
    flagged_df = df.withColumns(
        {"bad": is_malformed, "bad_body": when(is_malformed, col("body"))}
    )
    pos_col = f"{output_col}_pos"
    return (
        flagged_df.drop("body")
        .select("*", posexplode_outer("document").alias(pos_col, output_col))
        .withColumn(pos_col, when(col("bad"), WHOLE_BODY_POS).otherwise(col(pos_col)))
        .filter(isnotnull(pos_col))
        .drop("document", "bad")
    )


def get_field(value: Column | str, key: str) -> Column:
    """Return an object field by case-sensitive key. SQL null means missing; JSON null is a value."""
    return try_variant_get(value, f"$.{key}", "variant")


def items(value: Column | str, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def is_object(value: Column | str) -> Column:
    """Return whether a variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def boolean_value(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    is_number = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def stringify(value: Column, json_text: Column | None = None) -> Column:
    """Convert a variant to text: strings as is, numbers in shortest plain notation, others as JSON.

    Spark renders ``2e3`` as ``2000.0``, which the decimal-comma parser would read as 20000, so such
    numbers are reformatted. Pass ``json_text`` to reuse an existing ``to_json(value)``.
    """
    json_text = to_json(value) if json_text is None else json_text
    # Adding 0.0 normalizes -0.0.
    formatted = call_function(
        "format_number", value.try_cast("double") + 0.0, lit(_PLAIN_NUMBER_FORMAT)
    )
    return (
        when(json_text.startswith('"'), value.try_cast("string"))
        .when(json_text.rlike(r"\A-?[0-9]++\.(?:0\z|[0-9]++E)"), formatted)
        .otherwise(json_text)
    )
