"""Version tracking for the Parquet folders that make up a table.

Spark cannot safely overwrite files it is reading, and a job can fail at any time. Each write
therefore goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker::

    series_raw/version=00000001-full/ref_year=2024/      supersedes all earlier versions
    series_raw/version=00000002-delta/ref_year=2025/     upserts rows by key
    series_raw/version=00000003-append/ref_year=2025/    appends rows with new keys

Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from seriesmart.sources.files import find, list_names_descending

WRITE_KINDS = FULL, DELTA, APPEND = "full", "delta", "append"
YEAR_COLUMN = "ref_year"

# Partition years are clamped to this range so outlier dates can't create thousands of partitions.
FIRST_YEAR, LAST_YEAR = 2000, 2050

VERSION_GLOB = "version=*"


class Version(NamedTuple):
    """A table version, created by a single write."""

    number: int
    kind: str

    @classmethod
    def of(cls, folder: str) -> Version:
        """Parse a version from its folder name."""
        number, _, kind = folder.removeprefix("version=").partition("-")
        if kind not in WRITE_KINDS:
            raise ValueError(
                f"{folder} is of an unknown kind; compact with an earlier release"
            )
        return cls(int(number), kind)

    @property
    def folder(self) -> str:
        """The version's folder, relative to the table path."""
        return f"version={self.number:08d}-{self.kind}"


def list_active_versions(spark: SparkSession, path: str) -> list[Version]:
    """List committed versions in order from the latest full write, without scanning older ones."""
    candidates = []
    for folder in list_names_descending(spark, path, VERSION_GLOB):
        candidates.append(Version.of(folder))
        if candidates[-1].kind == FULL and find(spark, path, f"{folder}/_SUCCESS"):
            break
    markers = (
        find(spark, path, f"{build_versions_glob(candidates)}/_SUCCESS")
        if candidates
        else []
    )
    return [Version.of(marker.partition("/")[0]) for marker in markers]


def get_next_version(spark: SparkSession, path: str, kind: str) -> Version:
    """Return the next version, numbered after all existing ones, including uncommitted writes."""
    latest_folder = next(list_names_descending(spark, path, VERSION_GLOB), None)
    return Version(Version.of(latest_folder).number + 1 if latest_folder else 1, kind)


def list_year_partitions(
    spark: SparkSession,
    path: str,
    versions: list[Version],
    years: Collection[int] | None = None,
) -> dict[str, int]:
    """Map each partition folder of ``versions`` to its year, pruning to ``years`` if given."""
    folders = (
        find(spark, path, f"{build_versions_glob(versions)}/{YEAR_COLUMN}=*")
        if versions
        else []
    )
    year_by_folder = {folder: int(folder.rpartition("=")[2]) for folder in folders}
    if years is None:
        return year_by_folder
    clamped_years = {min(max(year, FIRST_YEAR), LAST_YEAR) for year in years}
    return {
        folder: year for folder, year in year_by_folder.items() if year in clamped_years
    }


def build_versions_glob(versions: Iterable[Version]) -> str:
    """Build a glob pattern that matches the folders of ``versions``."""
    return "{" + ",".join(version.folder for version in versions) + "}"
