"""Text clean-up."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, nullif

from seriesmart.settings import DEFAULT_FREQUENCY

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode white space from both ends; plain ``trim`` strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def fill_blank_text(text: Column | str, default: str) -> Column:
    """``default`` where the text is null or empty."""
    return coalesce(nullif(text, lit("")), lit(default))


def normalize_frequency(frequency: Column | str) -> Column:
    """A catalog frequency as the jobs compare it: in lower case, with empty meaning daily."""
    return lower(fill_blank_text(frequency, DEFAULT_FREQUENCY))
