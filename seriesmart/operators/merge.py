"""Key-based deduplication, upserts and surrogate id assignment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seriesmart.schemas import OBSERVATION_KEY, TableSpec

NUM_ID_BUCKETS = 4096

# New ids stay below this limit, so an imported id near the maximum can't exhaust the id range.
SURROGATE_ID_LIMIT = 2**62

# Resolves conflicts for keys in both the target and the batch. Takes the old and new rows as
# structs and maps each column to the condition under which it keeps its old value. The "*" entry
# is the default for columns without their own entry.
MergeRule = Callable[[Column, Column], Mapping[str, Column]]


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    This uses an aggregation, so each input partition shuffles at most one row per key, regardless
    of how many duplicates the key has.
    """
    return _deduplicate_by_key(df, key, order_by, F.max)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. See ``get_last_per_key``."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def join_observations(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two large tables on series and date.

    These keys compress so well that, without the hint, Spark's file-size estimate would lead it to
    broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(OBSERVATION_KEY), how)


def overwrite_except(*columns: str) -> MergeRule:
    """Build a merge rule that overwrites every column except ``columns``."""
    return lambda old, new: dict.fromkeys(columns, lit(True))


def overwrite_if_newer(
    version_fn: Callable[[Column], Column], keep: Sequence[str] = ()
) -> MergeRule:
    """Build a merge rule that overwrites a row only if the batch row is newer by ``version_fn``.

    Ties keep the existing row. Columns in ``keep`` are never overwritten.
    """
    return lambda old, new: {
        "*": version_fn(old) >= version_fn(new),
        **overwrite_except(*keep)(old, new),
    }


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    rule: MergeRule | None = None,
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df`` by ``key``.

    Without a ``rule``, a batch row overwrites every column, even with nulls. Keys must be unique
    on both sides, so the join cannot be skewed.
    """
    if rule is None:
        unmatched_df = target_df.join(batch_df.select(*key), list(key), "left_anti")
        return unmatched_df.select(*target_df.columns).unionByName(batch_df)
    return _resolve_merge(target_df, batch_df, key, rule).select(*key, "settled.*")


def get_changed_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    rule: MergeRule | None = None,
) -> DataFrame:
    """Return the ``upsert`` rows that may differ from ``target_df``, at most one per batch row.

    The target is first filtered to the batch's keys, which needs no shuffle for a small batch.
    """
    if rule is None:
        return batch_df
    matched_df = target_df.join(batch_df.select(*key), list(key), "left_semi")
    merged_df = _resolve_merge(matched_df, batch_df, key, rule)
    return merged_df.filter(~col("settled").eqNullSafe(col("old"))).select(
        *key, "settled.*"
    )


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Add the table columns missing from ``df``, filled with their default, ``now`` or null.

    Nulls in existing columns are treated as intentional and preserved.
    """
    defaults = {**spec.defaults, **dict.fromkeys(spec.stamps, now)}
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            column.name: lit(defaults.get(column.name)).cast(column.dataType)
            for column in spec.fields
            if column.name not in existing_columns
        }
    )


def assign_surrogate_ids(
    df: DataFrame, target_df: DataFrame, id_column: str, key: Sequence[str]
) -> DataFrame:
    """Assign surrogate ids above those in ``target_df``, deterministically across batch retries.

    Rows are hashed into buckets by key and numbered within each bucket, and the buckets' ids are
    interleaved. This avoids both the collisions of plain hashes and a global sort.
    """
    bucket = pmod(xxhash64(*key), lit(NUM_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long")
    )
    new_id = col(id_column) + target_df.agg(max_surrogate_id(id_column)).scalar()
    checked_id = when(new_id < SURROGATE_ID_LIMIT, new_id).otherwise(
        raise_error(f"no {id_column} is left")
    )
    return df.withColumn(
        id_column, (row_number - 1) * NUM_ID_BUCKETS + bucket + 1
    ).withColumn(id_column, checked_id)


def max_surrogate_id(id_column: str) -> Column:
    """Return an aggregate for the highest id below ``SURROGATE_ID_LIMIT``, or 0 if there is none."""
    return zeroifnull(F.max(when(col(id_column) < SURROGATE_ID_LIMIT, col(id_column))))


def _resolve_merge(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Full outer join on ``key``, returning ``old``, ``new`` and merged (``settled``) structs."""
    value_columns = [name for name in target_df.columns if name not in key]
    old, new = col("old"), col("new")
    keep_conditions = {"*": lit(False), **rule(old, new)}

    def resolve_column(name: str) -> Column:
        keep_old = new.isNull() | (
            old.isNotNull() & keep_conditions.get(name, keep_conditions["*"])
        )
        return when(keep_old, old[name]).otherwise(new[name]).alias(name)

    joined_df = target_df.select(*key, struct(*value_columns).alias("old")).join(
        batch_df.select(*key, struct(*value_columns).alias("new")),
        list(key),
        "full_outer",
    )
    return joined_df.withColumn("settled", struct(*map(resolve_column, value_columns)))


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    selected_row = agg_fn(struct(*order_by, *other_columns)).alias("picked")
    return df.groupBy(*key).agg(selected_row).select(*key, "picked.*")
