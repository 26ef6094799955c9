"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tü".split()
WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity copy group node fingerprint component_id leaks label score bits terms anchor tags"
    " spans start length text_hash ids block queue word uses rank distances main_text result"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, _ZIPF_WEIGHTS, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return (
        "".join(map(str.__add__, words, separators)).rstrip(" ,.\n").capitalize() + "."
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("unrelated")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def labels(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_rows``, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_on_texts(spark: SparkSession, texts: list, column_fn) -> list:
    """Evaluate ``column_fn("text")`` on each text and return the results in input order."""
    df = documents(spark, enumerate(texts)).select(
        "doc_id", column_fn("text").alias("value")
    )
    return df.toArrow().sort_by("doc_id")["value"].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
