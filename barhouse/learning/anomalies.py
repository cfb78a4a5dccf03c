"""Anomaly detection for bars that pass validation but look like vendor errors.

The baseline is estimated at two levels. Each stock's median and IQR convert a bar's signals to
robust z-scores, and their covariance across all inlier bars captures how the signals correlate:
a wide range is expected on a day with a large move and heavy volume, but not on a quiet one. The
score is the Mahalanobis distance under that covariance.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.metrics import stock_window
from barhouse.operators.ordering import with_position
from barhouse.schemas import FACT_KEY
from barhouse.session import repartition_by_key
from barhouse.sources.scratch import materialise

# Minimum scale for each signal, to avoid division by zero on a constant series.
MIN_SIGNAL_SCALES = {
    "move": 0.002,
    "detour": 0.002,
    "gap": 0.001,
    "range": 0.002,
    "turnover": 0.1,
}
# Bars with any absolute z-score above this are excluded from the covariance estimate.
INLIER_MAX_Z_SCORE = 6.0
# A log close is a spike if its distance to each neighbour exceeds the distance between them by this margin.
SPIKE_THRESHOLD = 0.15
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def score_anomalies(bars: DataFrame) -> DataFrame:
    """Return each clean bar's anomaly ``score``, ``main_signal`` and ``position`` by descending score."""
    z_scores = materialise(_compute_robust_z_scores(bars), "bar-deviations")
    whitened = (_weighted_sum(weights) for weights in _fit_whitening_matrix(z_scores))
    score = F.sqrt(reduce(add, (F.pow(component, 2) for component in whitened)))
    magnitudes = (
        F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
        for name in MIN_SIGNAL_SCALES
    )
    scored = z_scores.select(
        *FACT_KEY,
        "symbol",
        "close",
        "volume",
        score.alias("score"),
        F.greatest(*magnitudes)["name"].alias("main_signal"),
    )
    return with_position(
        materialise(scored, "bar-scores"), [], [-F.col("score"), *FACT_KEY]
    )


def _compute_robust_z_scores(bars: DataFrame) -> DataFrame:
    """Compute each signal's robust z-score from its per-stock median and IQR, using 0 where undefined.

    ``detour`` is how far a close lies outside the range of the previous and next closes. It is large for a
    one-day spike, but not for the following day or a split. After a spike, ``move`` and ``gap`` are measured
    from the pre-spike close so that the reversion is not flagged. A volume of 0 is treated as missing.
    """
    close, prev_close, prev2_close, next_close = map(
        F.col, ("log_close", "before", "earlier", "after")
    )
    lag_offsets = {"after": -1, "before": 1, "earlier": 2}
    neighbours = {
        name: F.lag(close, offset).over(stock_window())
        for name, offset in lag_offsets.items()
    }
    after_spike = (
        F.least(F.abs(prev_close - prev2_close), F.abs(prev_close - close))
        > F.abs(close - prev2_close) + SPIKE_THRESHOLD
    )
    reference_close = F.when(after_spike, prev2_close).otherwise(prev_close)
    log_bars = (
        repartition_by_key(bars, "stock_id")
        .withColumn("log_close", F.log("close"))
        .withColumns(neighbours)
    )
    spike_size = F.greatest(
        close - F.greatest(prev_close, next_close),
        F.least(prev_close, next_close) - close,
        F.lit(0),
    )
    signals = log_bars.select(
        *FACT_KEY,
        "symbol",
        "close",
        "volume",
        (close - reference_close).alias("move"),
        spike_size.alias("detour"),
        (F.log("open") - reference_close).alias("gap"),
        (F.log("high") - F.log("low")).alias("range"),
        F.when(F.col("volume") != 0, F.log1p(F.greatest("volume", F.lit(0)))).alias(
            "turnover"
        ),
    )
    by_stock = Window.partitionBy("stock_id")
    quartiles = {
        f"{name}_quartiles": F.percentile_approx(name, [0.25, 0.5, 0.75], 100).over(
            by_stock
        )
        for name in MIN_SIGNAL_SCALES
    }

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        scale = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(MIN_SIGNAL_SCALES[name]))
        return F.coalesce((F.col(name) - median) / scale, F.lit(0.0))

    z_scores = {name: compute_z_score(name) for name in MIN_SIGNAL_SCALES}
    return signals.withColumns(quartiles).withColumns(z_scores).drop(*quartiles)


def _fit_whitening_matrix(z_scores: DataFrame) -> np.ndarray:
    """Fit the matrix that decorrelates inlier z-scores and scales them to unit variance."""
    inliers = z_scores.where(
        F.greatest(*map(F.abs, MIN_SIGNAL_SCALES)) <= INLIER_MAX_Z_SCORE
    )
    second_moments = (
        F.avg(F.col(a) * F.col(b)) for a in MIN_SIGNAL_SCALES for b in MIN_SIGNAL_SCALES
    )
    num_signals = len(MIN_SIGNAL_SCALES)
    covariance = np.array(inliers.agg(*second_moments).first(), dtype=float).reshape(
        num_signals, num_signals
    )
    regularised = np.nan_to_num(covariance) + 0.1 * np.eye(num_signals)
    return np.linalg.inv(np.linalg.cholesky(regularised))


def _weighted_sum(weights: np.ndarray) -> Column:
    return reduce(
        add,
        (
            F.col(name) * float(weight)
            for name, weight in zip(MIN_SIGNAL_SCALES, weights)
        ),
    )
