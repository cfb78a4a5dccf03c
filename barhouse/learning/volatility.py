"""Forecast a stock's volatility over its next seven bars.

Volatility persists over several horizons at once (Corsi, "A simple approximate long-memory model
of realized volatility", 2009), so the model is a log-space regression on the mean absolute return over
the last day, week, month and full history.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.functions.numbers import clamp
from barhouse.operators.metrics import cumulative_window, stock_window, trailing_window
from barhouse.schemas import FACT_KEY
from barhouse.settings import LONG_WINDOW, SHORT_WINDOW
from barhouse.sources.scratch import materialise

# Splits and spikes produce unpredictable targets, so training labels are clipped to within
# this log-space distance of the stock's mean absolute return over the last month.
MAX_SURPRISE = 0.75


def volatility_examples(metrics: DataFrame) -> DataFrame:
    """Build examples with features from current and earlier bars, the ``actual`` target and its ``target_date``."""
    horizons = {
        "day": trailing_window(1),
        "week": trailing_window(SHORT_WINDOW),
        "month": trailing_window(LONG_WINDOW),
        "ever": cumulative_window(),
    }
    abs_return = F.when(~is_extreme_move(), F.abs("daily_return").cast("double"))
    features = {
        name: F.log1p(F.coalesce(F.avg("move").over(window), F.lit(0)))
        for name, window in horizons.items()
    }
    examples = metrics.withColumn("move", abs_return).select(
        *FACT_KEY,
        "volatility_7d",
        F.lead("volatility_7d", SHORT_WINDOW).over(stock_window()).alias("actual"),
        F.lead("trade_date", SHORT_WINDOW).over(stock_window()).alias("target_date"),
        features["month"].alias("typical"),
        F.array(*features.values()).alias("features"),
    )
    return examples.dropna(subset=["volatility_7d", "actual"])


def forecast_volatility(metrics: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast volatility from ``holdout_start`` onward, training only on targets known before that date.

    If the training set is empty, fall back to each row's current volatility.
    """
    examples = materialise(volatility_examples(metrics), "volatility-examples")
    examples = examples.withColumn("features", array_to_vector("features"))
    holdout_df = examples.where(F.col("trade_date") >= holdout_start)
    output_columns = [*FACT_KEY, "volatility_7d", "actual"]

    baseline = F.col("typical")
    label = clamp(F.log1p("actual"), baseline - MAX_SURPRISE, baseline + MAX_SURPRISE)
    train_df = examples.where(F.col("target_date") < holdout_start).withColumn(
        "label", label
    )
    if train_df.isEmpty():
        return holdout_df.select(
            *output_columns, F.col("volatility_7d").cast("double").alias("predicted")
        )

    model = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(holdout_df).select(
        *output_columns, predicted.alias("predicted")
    )
