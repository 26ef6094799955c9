"""A keyed Parquet table with validated, atomic writes."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from seriesmart.functions.dates import DateRange
from seriesmart.operators.constraints import BatchSummary, validate_batch
from seriesmart.operators.merge import (
    MergeRule,
    get_changed_rows,
    overwrite_except,
    upsert,
)
from seriesmart.schemas import TableSpec
from seriesmart.session import cached
from seriesmart.sources import files, versions
from seriesmart.sources.versions import APPEND, DELTA, FULL, YEAR_COLUMN, Version

SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A table's initial data, given as a DataFrame or a Parquet path.
InitialData = DataFrame | str


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned Parquet table defined by ``spec`` and stored at ``path``.

    Before the first write, reads return the initial data in ``opening``, if any. The first write
    persists that data together with its own changes, so migrating existing data takes one pass
    instead of two. Initial data is stored as is, even if it violates constraints.

    Validated writes scan their input twice, so they cache it. Pass ``cache=False`` for input read
    directly from a cache or from files, and ``checked`` if ``validate_batch`` has already run.

    A DataFrame returned by ``read`` is a snapshot and is unaffected by later writes.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    opening: InitialData | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def versions(self) -> list[Version]:
        """Return the active versions that make up the table."""
        return versions.list_active_versions(self.spark, self.path)

    def added_since(self, version_number: int) -> list[Version] | None:
        """Return the versions after ``version_number``, or None if they don't build on it."""
        active_versions = self.versions()
        newer_versions = [
            version for version in active_versions if version.number > version_number
        ]
        return None if newer_versions == active_versions else newer_versions

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the table with its declared schema, pruning partitions to ``years`` if given."""
        if (active_versions := self.versions()) or self.opening is None:
            return self.read_versions(active_versions, years)
        if isinstance(self.opening, str):
            return self.spark.read.schema(self.spec.schema).parquet(self.opening)
        return (
            self._no_rows().unionByName(self.opening, True).select(*self.spec.columns)
        )

    def read_versions(
        self, table_versions: list[Version], years: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``table_versions``, returning the latest row for each key."""
        deltas = [version for version in table_versions if version.kind == DELTA]
        base_df = self._files(
            [version for version in table_versions if version.kind != DELTA], years
        )
        if not deltas:
            return base_df
        return upsert(
            base_df, self._files(deltas, years, overlap=len(deltas) > 1), self.spec.key
        )

    def years_of(self, table_versions: list[Version]) -> set[int]:
        """Return the partition years present in ``table_versions``."""
        return set(
            versions.list_year_partitions(
                self.spark, self.path, table_versions
            ).values()
        )

    def scan(self, columns: Sequence[str], date_range: DateRange) -> DataFrame:
        """Read ``columns`` for a date range, without listing files in other year partitions."""
        years = range(date_range.start.year, date_range.end.year + 1)
        return (
            self.read(years)
            .filter(date_range.holds(self.spec.dated_by))
            .select(*columns)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates."""
        return self.read({day.year for day in days}).filter(
            col(self.spec.dated_by).isin(*days)
        )

    def create(self) -> None:
        """Create the table from its initial data if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` without validation."""
        self._write(FULL, df)

    def load(self, df: DataFrame) -> None:
        """Append ``df`` without validation."""
        if self.opening is not None and not self.exists():
            df = self.read().unionByName(df.select(*self.spec.columns))
        self._write(APPEND, df)

    def append(
        self, df: DataFrame, cache: bool = True, checked: BatchSummary | None = None
    ) -> int:
        """Validate and append rows whose keys are known to be new. Return the row count."""
        with self._batch(df, cache, checked) as (batch_df, summary):
            if summary.rows or not self.exists():
                # Rebalance to avoid small files: new rows are often spread over many partitions.
                self.load(batch_df.hint("rebalance", *self.spec.key))
            else:
                self._repoint()
        return summary.rows

    def insert_missing(self, df: DataFrame, cache: bool = True) -> int:
        """Validate and insert rows with new keys, skipping the rest. Return the inserted count."""
        if self.opening is None and not self.exists():
            return self.append(df, cache)
        return self.append(df.join(self.read(), list(self.spec.key), "left_anti"))

    def upsert(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        cache: bool = True,
        checked: BatchSummary | None = None,
    ) -> int:
        """Validate and upsert ``df``, preserving existing values in the ``keep`` columns."""
        return self.merge(df, overwrite_except(*keep) if keep else None, cache, checked)

    def merge(
        self,
        df: DataFrame,
        rule: MergeRule | None,
        cache: bool = True,
        checked: BatchSummary | None = None,
    ) -> int:
        """Validate and merge ``df``, resolving key conflicts with ``rule``. Return its row count.

        Only changed rows are written, as a delta that is merged on read until ``compact`` runs.
        Small tables, whose size is bounded by the calendar, are rewritten in full instead.
        """
        key, is_new = self.spec.key, not self.exists()
        with self._batch(df, cache, checked) as (batch_df, summary):
            if is_new and self.opening is None:
                self.replace(batch_df)
            elif is_new or (summary.rows and self.spec.is_small):
                self.replace(upsert(self.read(), batch_df, key, rule))
            elif summary.rows:
                self._write(
                    DELTA,
                    get_changed_rows(self.read(summary.years), batch_df, key, rule),
                )
            else:
                self._repoint()
        return summary.rows

    def delete(self, match_df: DataFrame) -> None:
        """Rewrite the table without the rows that match ``match_df`` on all of its columns."""
        full_table = self._with_stored_columns()
        existing_df = full_table.read()
        if (
            not self.exists()
            or not existing_df.join(match_df, match_df.columns, "left_semi").isEmpty()
        ):
            full_table.replace(
                existing_df.join(match_df, match_df.columns, "left_anti")
            )
        else:
            self._repoint()

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, range-partitioned by year and key."""
        full_table = self._with_stored_columns()
        year_cols = [F.year(self.spec.dated_by)] if self.spec.dated_by else []
        full_table.replace(
            full_table.read().repartitionByRange(*year_cols, *self.spec.key)
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted version folders for external cleanup."""
        active_folders = {version.folder for version in self.versions()}
        all_folders = files.find(self.spark, self.path, versions.VERSION_GLOB)
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def expose(self, view_name: str) -> None:
        """Register the table as a SQL catalog view that is refreshed on every write."""
        if isinstance(self.opening, DataFrame):
            self.create()
        files.touch(self.spark, f"{self.path}/_names/{view_name}")
        self._point(view_name)

    @contextmanager
    def _batch(
        self, df: DataFrame, cache: bool, checked: BatchSummary | None
    ) -> Iterator[tuple[DataFrame, BatchSummary]]:
        batch_df = df.select(*self.spec.columns)
        with cached(batch_df) if cache and not checked else nullcontext():
            yield batch_df, checked or validate_batch(batch_df, self.spec)

    def _folders(
        self, table_versions: list[Version], years: Collection[int] | None = None
    ) -> list[str]:
        if self.spec.dated_by:
            folders = versions.list_year_partitions(
                self.spark, self.path, table_versions, years
            )
        else:
            folders = [version.folder for version in table_versions]
        return [f"{self.path}/{folder}" for folder in folders]

    def _files(
        self,
        table_versions: list[Version],
        years: Collection[int] | None,
        overlap: bool = False,
    ) -> DataFrame:
        if not (folders := self._folders(table_versions, years)):
            return self._no_rows()
        df = self.spark.read.schema(self.spec.schema).parquet(*folders)
        if overlap:
            return df.selectExpr("*", self._age_sql()).filter("age = 1").drop("age")
        return df

    def _with_stored_columns(self) -> Table:
        """Return this table extended with any extra stored columns, so rewrites preserve them."""
        if not (folders := self._folders(self.versions())):
            return self
        stored_schema = (
            self.spark.read.option("mergeSchema", True).parquet(*folders).schema
        )
        extra_fields = [
            field for field in stored_schema if field.name not in self.spec.columns
        ]
        return replace(self, spec=self.spec.extended(*extra_fields))

    def _write(self, kind: str, df: DataFrame) -> None:
        df = df.select(*self.spec.columns)
        sort_cols = self.spec.key
        if self.spec.dated_by:
            year = greatest(F.year(self.spec.dated_by), lit(versions.FIRST_YEAR))
            df = df.withColumn(YEAR_COLUMN, least(year, lit(versions.LAST_YEAR)))
            sort_cols = (YEAR_COLUMN, *sort_cols)
        # Sorting by key lets readers skip row groups using min/max statistics.
        folder = f"{self.path}/{versions.get_next_version(self.spark, self.path, kind).folder}"
        self._save(df.sortWithinPartitions(*sort_cols), folder)
        self._repoint()

    def _save(self, df: DataFrame, folder: str) -> None:
        self._writer(df).option(SUCCESS_MARKER_CONFIG_KEY, True).parquet(folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(YEAR_COLUMN) if self.spec.dated_by else df.write

    def _repoint(self) -> None:
        """Refresh the views, even after a no-op write, in case the last write was interrupted."""
        for view_name in files.find(self.spark, f"{self.path}/_names", "*"):
            if self.spark.catalog.tableExists(view_name):
                self._point(view_name)

    def _point(self, view_name: str) -> None:
        """Create or replace ``view_name`` to match the current result of ``read``."""
        active_versions = self.versions()
        select_sql = f"SELECT {', '.join(self.spec.public_columns)} FROM"
        base_sql = self._source_sql(
            [version for version in active_versions if version.kind != DELTA]
        )
        if not active_versions and self.opening is not None:
            base_sql = f"parquet.`{self.opening}`"
        query = f"{select_sql} {base_sql or f'({self._no_rows_sql()})'}"
        if delta_sql := self._source_sql(
            [version for version in active_versions if version.kind == DELTA]
        ):
            query += f""" older ANTI JOIN {delta_sql} newer USING ({", ".join(self.spec.key)})
                UNION ALL {select_sql} (SELECT *, {self._age_sql()} FROM {delta_sql}) WHERE age = 1"""
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _source_sql(self, table_versions: list[Version]) -> str | None:
        if not self._folders(table_versions):
            return None
        pattern = versions.build_versions_glob(table_versions) + (
            f"/{YEAR_COLUMN}=*" if self.spec.dated_by else ""
        )
        return f"parquet.`{self.path}/{pattern if len(table_versions) > 1 else table_versions[0].folder}`"

    def _age_sql(self) -> str:
        """Return SQL that ranks each key's rows newest first; file paths sort in version order."""
        key_sql = ", ".join(self.spec.key)
        return f"row_number() OVER (PARTITION BY {key_sql} ORDER BY _metadata.file_path DESC) AS age"

    def _no_rows(self) -> DataFrame:
        return self.spark.sql(self._no_rows_sql())

    def _no_rows_sql(self) -> str:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.spec.fields
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
