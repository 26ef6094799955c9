"""Parse numeric strings into exact decimals.

Both parsers round half away from zero to six decimal places. They return null instead of raising
for non-numeric input and for magnitudes of 10^12 or more.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, replace, when

from seriesmart.functions.text import trim_whitespace
from seriesmart.schemas import VALUE_DECIMAL

NumberParser = Callable[[Column], Column]

# ASCII digits with optional sign, fraction and exponent. Possessive quantifiers prevent
# backtracking on long invalid input.
_NUMBER_LITERAL_PATTERN = (
    r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)

# Fast path for nearly all input: these values need no trimming or exponent check.
_COMMON_DECIMAL_COMMA_PATTERN = r"\A-?[0-9][0-9.]*+(?:,[0-9]*+)?\z"


def read_comma_number(text: Column, blank_as_null: bool = False) -> Column:
    """Parse a decimal-comma number such as ``1.234,56``.

    Every dot is treated as a thousands separator, so ``7.1250`` parses as 71250. Blank input
    parses as zero unless ``blank_as_null`` is set.
    """
    literal = trim_whitespace(_normalize_decimal_separator(text))
    return (
        when(
            text.rlike(_COMMON_DECIMAL_COMMA_PATTERN),
            _normalize_decimal_separator(text).try_cast(VALUE_DECIMAL),
        )
        .when(literal == "", lit(None if blank_as_null else 0))
        .otherwise(_to_decimal(literal))
    )


def read_dot_number(text: Column) -> Column:
    """Parse a dot-decimal number such as ``1234.56``; null if it is blank or contains a comma."""
    return when(~text.contains(","), _to_decimal(trim_whitespace(text)))


def parse_number_by_separator(
    text: Column, separator: Column, default: NumberParser
) -> Column:
    """Parse using the decimal ``separator`` ("comma" or "dot"), or ``default`` if it is null."""
    parsed = when(separator == "dot", read_dot_number(text)).otherwise(
        read_comma_number(text)
    )
    return when(separator.isNull(), default(text)).otherwise(parsed)


def is_out_of_range(text: Column) -> Column:
    """Return whether a decimal-comma string is well formed but overflows the decimal type."""
    # Short strings without an exponent can't overflow, so skip parsing them.
    may_overflow = (octet_length(text) > 12) | text.contains("e") | text.contains("E")
    is_well_formed = trim_whitespace(_normalize_decimal_separator(text)).rlike(
        _NUMBER_LITERAL_PATTERN
    )
    return may_overflow & is_well_formed & read_comma_number(text).isNull()


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(replace(text, lit(".")), lit(","), lit("."))


def _to_decimal(literal: Column) -> Column:
    # The double is only used to filter extreme exponents, which a decimal cast would fully expand.
    magnitude = F.abs(literal.try_cast("double"))
    value = when(magnitude < 1e-7, lit(0)).when(
        magnitude < 1e13, literal.try_cast(VALUE_DECIMAL)
    )
    return when(literal.rlike(_NUMBER_LITERAL_PATTERN), value)


NUMBER_PARSERS: dict[str, NumberParser] = {
    "comma": read_comma_number,
    "dot": read_dot_number,
}
