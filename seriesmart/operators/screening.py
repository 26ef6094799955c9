"""Split rows into accepted and rejected. Validating operators flag bad rows with a ``reason``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, isnull


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return keep_where(rows, isnull("reason")).drop("reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return keep_where(rows, isnotnull("reason"))


def keep_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)``, but block predicate pushdown for expensive columns.

    The optimizer pushes a plain filter below its projections and inlines their expressions, so a
    JSON document can be parsed dozens of times. It cannot push this filter past the generator.
    """
    return (
        rows.withColumn("kept", explode(array(condition))).filter("kept").drop("kept")
    )
