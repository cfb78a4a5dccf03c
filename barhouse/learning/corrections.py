"""Predict which newly ingested bars the vendor will correct, to prioritise them for refetching.

A provisional bar is one captured before the trading day ended. It tends to have low
volume and to close at its high or low, and some stocks get such bars far more often than others.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.dates import utc_date
from barhouse.functions.numbers import clamp
from barhouse.operators.metrics import stock_window
from barhouse.operators.newest import latest_row_struct
from barhouse.operators.staging import symbol_ids
from barhouse.schemas import FACT_KEY, LANDING_ORDER, RAW_KEY
from barhouse.settings import INCREMENTAL_DAYS
from barhouse.sources.scratch import materialise

VOLUME_BASELINE_BARS = 20


def get_first_versions(raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return active stocks' bars as first ingested, flagged ``revised`` if the latest close differs."""
    bar_struct = F.struct("high", "low", "close", "volume", "ingested_at")
    versions = raw.groupBy(*RAW_KEY).agg(
        F.min_by(bar_struct, F.struct(*LANDING_ORDER)).alias("first"),
        latest_row_struct(["close"], LANDING_ORDER).alias("last"),
    )
    is_revised = ~F.col("first.close").eqNullSafe(F.col("last.close"))
    active_versions = versions.join(symbol_ids(stocks), "symbol")
    return active_versions.select(*FACT_KEY, "first.*", is_revised.alias("revised"))


def predict_corrections(bars: DataFrame, holdout_start: date) -> DataFrame:
    """Predict correction probabilities for bars from ``holdout_start`` onward, training on earlier bars.

    ``bars`` is the output of ``get_first_versions``. If the training set does not contain both
    classes, every score is its Laplace-smoothed revision rate.
    """
    examples = materialise(_with_features(bars, holdout_start), "correction-examples")
    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.where(F.isnotnull("label"))
    holdout_df = examples.where(F.isnull("label"))

    total, num_revised = train_df.agg(F.count("*"), F.count_if("revised")).first()
    if num_revised in (0, total):
        return holdout_df.select(
            *FACT_KEY, "revised", F.lit((num_revised + 1) / (total + 2)).alias("score")
        )

    model = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-3).fit(train_df)
    score = vector_to_array("probability")[1]
    return model.transform(holdout_df).select(
        *FACT_KEY, "revised", score.alias("score")
    )


def _with_features(bars: DataFrame, holdout_start: date) -> DataFrame:
    """Build features and labels. ``label`` is null on holdout bars to prevent leakage into window features."""
    history_window = stock_window().rowsBetween(Window.unboundedPreceding, -1)
    baseline_window = stock_window().rowsBetween(-VOLUME_BASELINE_BARS, -1)
    labelled_df = bars.withColumns(
        {
            "label": F.when(
                F.col("trade_date") < holdout_start, F.col("revised").cast("double")
            ),
            "log_volume": F.log("volume"),
        }
    )
    features = [
        clamp(
            F.col("log_volume") - F.avg("log_volume").over(baseline_window), -2.0, 1.0
        ),
        F.isnull("log_volume"),
        (F.col("close") == F.col("high")) | (F.col("close") == F.col("low")),
        F.col("high") == F.col("low"),
        F.datediff(utc_date("ingested_at"), "trade_date") > INCREMENTAL_DAYS,
        (F.sum("label").over(history_window) + 1)
        / (F.count("label").over(history_window) + 4),
    ]
    imputed_features = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    )
    return labelled_df.select(
        *FACT_KEY, "revised", "label", F.array(*imputed_features).alias("features")
    )
