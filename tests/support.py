"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField
from pyspark.sql.pandas.types import to_arrow_schema

from seriesmart.schemas import DATE, TIMESTAMP, SILVER, VALUE_DECIMAL, TableSpec

NOW = datetime(2025, 7, 1, 10, 30, tzinfo=UTC)
EARLIER = datetime(2025, 6, 1, tzinfo=UTC)

# Default values for non-nullable columns that a test does not set.
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "bigint": 1,
    "boolean": True,
    "date": "2025-01-01",
    "timestamp": EARLIER,
}


def day(number: int) -> date:
    """Return the ``number``th day of 2025."""
    return date(2024, 12, 31) + timedelta(days=number)


def month(number: int) -> date:
    """Return the first day of the month that is ``number`` months after January 2015."""
    return date(2015 + number // 12, number % 12 + 1, 1)


def at_minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after ``EARLIER``."""
    return EARLIER + timedelta(minutes=number)


def dec(value) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 6)


def make_arrow_table(spec: TableSpec, rows) -> pa.Table:
    """Build an Arrow table with the schema of ``spec`` from dict rows.

    Dates and timestamps may be ISO strings, and decimals may be any numeric type.
    """

    def get_field_value(row: dict, field: StructField):
        default = (
            None
            if field.nullable
            else _DEFAULTS_BY_TYPE.get(field.dataType.simpleString(), 0)
        )
        value = row.get(field.name, default)
        if isinstance(value, str) and field.dataType == DATE:
            return date.fromisoformat(value)
        if isinstance(value, str) and field.dataType == TIMESTAMP:
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        return dec(value) if field.dataType == VALUE_DECIMAL else value

    records = [
        {field.name: get_field_value(row, field) for field in spec.fields}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema.toNullable()))


def named(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def table(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame for ``spec`` from tuples of values for the space-separated ``columns``."""
    return spark.createDataFrame(make_arrow_table(spec, named(columns, *rows)))


def write_snapshot(snapshot_dir: Path, tables: dict[TableSpec, list[dict]]) -> str:
    """Write each table's rows to a Parquet file in ``snapshot_dir``."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec, rows), snapshot_dir / f"{spec.name}.parquet"
        )
    return str(snapshot_dir)


def series(
    spark: SparkSession, values: dict[int, list], dates=lambda n: day(n + 1)
) -> DataFrame:
    """Build a silver DataFrame from each series' values on consecutive ``dates``; None leaves a gap."""
    rows = [
        (series_id, dates(index), value)
        for series_id, series_values in values.items()
        for index, value in enumerate(series_values)
        if value is not None
    ]
    return table(spark, SILVER, "series_id ref_date value_num", *rows)


def collect_rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect the space-separated ``columns`` (default: all) as sorted tuples, with UTC timestamps."""
    return _sorted_rows((df.select(*columns.split()) if columns else df).toArrow())


def collect_column(df: DataFrame, name: str, order_by: str = "ref_date") -> list:
    """Collect one column's values, sorted by the space-separated ``order_by`` columns."""
    return [
        row[-1]
        for row in collect_rows(df.select(*order_by.split(), df[name].alias("wanted")))
    ]


def connect_duckdb(snapshot_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, snapshot_dir: Path | str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``.

    Doubles are compared with a tolerance of 1e-9. If the SQL result omits ``event_id``,
    that column is only checked for being unique and non-null.
    """
    expected, actual = (
        connect_duckdb(snapshot_dir).sql(sql).to_arrow_table(),
        df.toArrow(),
    )
    if "event_id" in actual.column_names and "event_id" not in expected.column_names:
        assert len(actual["event_id"].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns("event_id")
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs
