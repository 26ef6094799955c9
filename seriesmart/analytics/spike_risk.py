"""Estimation of the probability that a quote's next observation is a spike."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    row_number,
    zeroifnull,
)

from seriesmart.functions.changes import is_spike, percent_change
from seriesmart.operators.timeseries import (
    series_window,
    select_points,
    with_trailing_sums,
)
from seriesmart.sources.files import materialize

# Minimum number of preceding rows in a series before a row is used for training or scoring.
WARM_UP_ROWS = 20

# Cap on absolute percent changes, so that a single data error is not mistaken for high volatility.
MOVE_CAP = 6.0

# A value more than this many percent from both preceding values is treated as a data error, which
# the next value is expected to revert.
DATA_ERROR_THRESHOLD = 50.0

LOOKBACK_WINDOWS = (5, 20, 60)
FEATURES = (
    *(f"unrest_{rows}" for rows in LOOKBACK_WINDOWS),
    "unrest_ever",
    "last_move",
    "after_error",
)


def build_spike_features(quotes: DataFrame) -> DataFrame:
    """Return the ``is_spike`` label and lagged features for each row after the warm-up period."""
    window = series_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Features use only these three lags, so the current value cannot leak into them.
    lag_1, lag_2, lag_3 = (
        lag("value_num", offset).over(window) for offset in (1, 2, 3)
    )
    abs_change = F.abs(percent_change(lag_1, lag_2))
    after_error = (abs_change > DATA_ERROR_THRESHOLD) & (
        F.abs(percent_change(lag_1, lag_3)) > DATA_ERROR_THRESHOLD
    )
    labelled = select_points(quotes).withColumns(
        {
            "is_spike": is_spike(col("value_num"), lag_1),
            "last_move": least(zeroifnull(abs_change), lit(MOVE_CAP)),
            "after_error": after_error.eqNullSafe(True).cast("double"),
            "earlier_rows": row_number().over(window) - 1,
        }
    )

    def log_volatility(total: Column, count: Column) -> Column:
        return log(total / greatest(count, lit(1)) + 0.05)

    lookbacks = {f"unrest_{size}": size for size in LOOKBACK_WINDOWS}
    n_changes = col("earlier_rows") - 1
    features = {
        **{
            name: log_volatility(col(name), least(n_changes, lit(size)))
            for name, size in lookbacks.items()
        },
        "unrest_ever": log_volatility(
            F.sum("last_move").over(cumulative_window), n_changes
        ),
        "past_share": (count_if("is_spike").over(preceding_window) + 0.5)
        / (col("earlier_rows") + 1),
    }
    return (
        with_trailing_sums(labelled, lookbacks, "last_move")
        .withColumns(features)
        .filter((col("earlier_rows") >= WARM_UP_ROWS) & isnotnull("is_spike"))
        .select("series_id", "ref_date", "is_spike", "past_share", *FEATURES)
    )


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit one logistic regression across all series and return its probability as an expression.

    Falls back to each series' historical spike rate if the training data does not contain both
    classes.
    """
    if examples.select("is_spike").distinct().count() < 2:
        return col("past_share")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(examples).withColumn(
        "label", col("is_spike").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training)
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    log_odds = sum(col(name) * weight for name, weight in weights) + model.intercept
    return 1 / (1 + exp(-log_odds))


def spike_risk(quotes: DataFrame, train_before: date) -> DataFrame:
    """Train on examples dated before ``train_before`` and predict ``risk`` for the rest."""
    examples = materialize(build_spike_features(quotes))
    is_training = col("ref_date") < train_before
    risk = fit_risk_model(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "series_id", "ref_date", "is_spike", risk.alias("risk")
    )
