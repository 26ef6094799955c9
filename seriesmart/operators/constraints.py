"""Violation reports and pre-write validation for table constraints that Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from seriesmart.functions.numbers import is_out_of_range
from seriesmart.schemas import OBSERVATION_KEY, TableSpec

# Maps each rule name to the condition that is true when a row violates it.
Rules = Mapping[str, Column]


class ConstraintError(ValueError):
    """Raised when a batch fails validation. ``counts`` holds the violation count for each rule."""

    def __init__(self, table: str, counts: Mapping[str, int]):
        self.counts = dict(counts)
        violations = ", ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(counts.items())
        )
        super().__init__(f"refused to write {table}: {violations}")


class BatchSummary(NamedTuple):
    """A valid batch's row count, affected years (for dated tables) and any custom metrics."""

    rows: int
    years: list[int] | None
    tallies: Mapping[str, int]


def build_table_rules(spec: TableSpec) -> dict[str, Column]:
    """Build the not-null and allowed-value rules for a table."""
    required_columns = [column.name for column in spec.fields if not column.nullable]
    return {
        **_build_not_null_rules(*required_columns),
        **build_allowed_value_rules(spec),
    }


def build_allowed_value_rules(spec: TableSpec) -> dict[str, Column]:
    """Build rules for the columns restricted to a set of allowed values."""
    return {
        f"{name}_not_allowed": ~col(name).isin(*values)
        for name, values in spec.allowed.items()
    }


def build_feed_rules() -> dict[str, Column]:
    """Build the rules an incoming observation must pass to load into bronze and silver."""
    return {
        **_build_not_null_rules("series_id", "ref_date", "value_raw", "source"),
        "value_out_of_range": is_out_of_range(col("value_raw")),
    }


def find_violations(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return each row once per rule it violates, with the ``rule_name``."""
    rule_names = array(*(when(condition, name) for name, condition in rules.items()))
    exploded_df = rows.filter(_any_rule_violated(rules)).withColumn(
        "rule_name", explode(rule_names)
    )
    return exploded_df.filter(col("rule_name").isNotNull())


def validate_batch(
    rows: DataFrame, spec: TableSpec, rules: Rules | None = None, **metrics: Column
) -> BatchSummary:
    """Validate a batch before writing; raise ``ConstraintError`` on any violation or duplicate key.

    ``rules`` defaults to the table's rules. A valid batch takes a single pass, which also sums
    ``metrics``, so stage counters need no extra job and stay exact under task retries. Rejected
    rows (those with a ``reason``) count toward the metrics but are not validated, unless the
    target table stores rejected rows.
    """
    rules = build_table_rules(spec) if rules is None else rules
    skip_rejected = "reason" in rows.columns and "reason" not in spec.columns
    should_validate = isnull("reason") if skip_rejected else lit(True)
    counters = {
        "rows": should_validate,
        "bad": should_validate & _any_rule_violated(rules),
        **metrics,
    }
    per_key_aggs = [
        F.sum(value.cast("long")).alias(name) for name, value in counters.items()
    ]
    total_aggs = [zeroifnull(F.sum(name)).alias(name) for name in counters]
    total_aggs.append(count_if(col("rows") > 0).alias("keys"))
    if spec.dated_by:
        per_key_aggs.append(F.max(year(spec.dated_by)).alias("year"))
        total_aggs.append(collect_set("year").alias("years"))
    stats = rows.groupBy(*spec.key).agg(*per_key_aggs).agg(*total_aggs).first().asDict()

    violation_counts = {}
    if stats["bad"]:
        violations_df = find_violations(rows.filter(should_validate), rules)
        violation_counts = dict(violations_df.groupBy("rule_name").count().collect())
    if duplicate_count := stats["rows"] - stats["keys"]:
        violation_counts["repeated_key"] = duplicate_count
    if violation_counts:
        raise ConstraintError(spec.name, violation_counts)
    return BatchSummary(
        stats["keys"], stats.get("years"), {name: stats[name] for name in metrics}
    )


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return the duplicate observation keys in a feed, flagging those with conflicting raw values.

    Duplicates of an arrival share its raw value, so distinct arrivals are counted per value and
    then summed. This avoids the row expansion caused by two distinct counts in one aggregation.
    """
    per_value_df = (
        feed.dropna(subset=list(OBSERVATION_KEY))
        .groupBy(*OBSERVATION_KEY, "value_raw")
        .agg(F.count("*").alias("rows"), count_distinct("arrival_id").alias("arrivals"))
    )
    per_key_df = per_value_df.groupBy(*OBSERVATION_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("arrivals").alias("arrival_count"),
        F.count("value_raw").alias("value_count"),
    )
    return per_key_df.filter(col("row_count") > 1).withColumn(
        "conflicting", col("value_count") > 1
    )


def _build_not_null_rules(*columns: str) -> dict[str, Column]:
    return {f"{name}_null": isnull(name) for name in columns}


def _any_rule_violated(rules: Rules) -> Column:
    is_violated = lit(False)
    for condition in rules.values():
        is_violated |= condition
    return is_violated
