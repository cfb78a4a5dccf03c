"""Tests that the ML models beat simple baselines on held-out data and have no target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.learning.anomalies import score_anomalies
from barhouse.learning.clusters import FEATURE_COLUMNS, cluster_profiles
from barhouse.learning.corrections import predict_corrections, get_first_versions
from barhouse.learning.sectors import predict_sectors
from barhouse.learning.volatility import forecast_volatility, volatility_examples
from barhouse.operators.metrics import with_returns
from barhouse.queries import learning
from barhouse.queries.common import read_clean_bars, read_inputs, read_metrics
from barhouse.schemas import FACT_KEY, STOCKS
from tests.support import (
    CLEAN_BARS_SCHEMA,
    TODAY,
    days_ago,
    make_dataframe,
    make_bar_series,
    make_stock,
    values,
)

NEW_YEAR = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def collect_scores_by_key(df, column):
    return {row[:2]: row[2] for row in values(df, *FACT_KEY, column)}


def test_volatility_forecast_beats_persistence_and_median_baselines(spark, sample_dir):
    result = learning.volatility_forecast(spark, sample_dir).toPandas()
    examples = volatility_examples(read_metrics(spark, sample_dir, TODAY))
    median = (
        examples.where(F.col("target_date") < NEW_YEAR)
        .agg(F.median("actual"))
        .first()[0]
    )

    def log_mae(predicted):
        return np.abs(
            np.log1p(predicted) - np.log1p(result.actual.astype(float))
        ).mean()

    assert len(result) >= 1000 and result.trade_date.min() >= NEW_YEAR
    assert log_mae(result.predicted) < 0.9 * min(
        log_mae(result.volatility_7d.astype(float)), log_mae(median)
    )


def test_volatility_forecast_does_not_depend_on_future_bars(spark, sample_dir):
    metrics = read_metrics(spark, sample_dir, TODAY)
    baseline = collect_scores_by_key(
        forecast_volatility(metrics, NEW_YEAR), "predicted"
    )
    truncated = forecast_volatility(
        metrics.where(F.col("trade_date") < FEBRUARY), NEW_YEAR
    )
    truncated = collect_scores_by_key(truncated, "predicted")
    assert truncated and truncated == pytest.approx(
        {key: baseline[key] for key in truncated}
    )


def test_correction_scores_meet_auc_threshold(spark, sample_dir):
    result = learning.correction_risk(spark, sample_dir).toPandas()
    num_revised = result.revised.sum()
    num_unrevised = (~result.revised).sum()
    u_statistic = (
        result.score.rank()[result.revised].sum() - num_revised * (num_revised + 1) / 2
    )
    assert (
        result.score.between(0, 1).all()
        and u_statistic / (num_revised * num_unrevised) >= 0.75
    )


def test_correction_scores_do_not_depend_on_held_out_labels_or_future_bars(
    spark, sample_dir
):
    bars = get_first_versions(*read_inputs(spark, sample_dir, "raw_prices", "stocks"))
    flipped = bars.withColumn(
        "revised", F.col("revised") != (F.col("trade_date") >= FEBRUARY)
    )
    baseline = collect_scores_by_key(predict_corrections(bars, FEBRUARY), "score")
    altered = predict_corrections(
        flipped.where(F.col("trade_date") < days_ago(20)), FEBRUARY
    )
    altered = collect_scores_by_key(altered, "score")
    assert altered and altered == pytest.approx({key: baseline[key] for key in altered})


def test_sector_classifier_beats_majority_class_baseline(spark, sample_dir):
    labelled = (
        learning.sector_classifier(spark, sample_dir)
        .toPandas()
        .dropna(subset="known_sector")
    )
    baseline_accuracy = labelled.known_sector.value_counts(normalize=True).max()
    assert (
        labelled.known_sector == labelled.predicted_sector
    ).mean() >= baseline_accuracy + 0.4


def test_sector_prediction_does_not_leak_own_label(spark, sample_dir):
    returns = with_returns(read_clean_bars(spark, sample_dir, TODAY))
    (stocks,) = read_inputs(spark, sample_dir, "stocks")
    unique_sector_stocks = stocks.withColumn("sector", F.col("symbol"))
    result = values(
        predict_sectors(returns, unique_sector_stocks),
        "known_sector",
        "predicted_sector",
    )
    assert result and all(predicted not in (None, known) for known, predicted in result)


def test_sector_is_predicted_without_signal_only_if_another_stock_is_labelled(spark):
    bars = make_dataframe(
        spark,
        CLEAN_BARS_SCHEMA,
        make_bar_series(1, [5] * 61)
        + make_bar_series(2, [5] * 61)
        + make_bar_series(3, [5] * 60),
    )
    sectors = {1: "Banks", 2: "", 3: "Metals"}
    rows = [
        make_stock(n, f"S{n}", sector=sector, company_name="")
        for n, sector in sectors.items()
    ]
    result = predict_sectors(with_returns(bars), make_dataframe(spark, STOCKS, rows))
    assert values(result, *result.columns) == [(1, "Banks", None), (2, None, "Banks")]


def test_clusters_are_compact_and_converged(spark, sample_dir):
    result = learning.stock_clusters(spark, sample_dir).toPandas()
    features = result[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(result.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[result.index, result.cluster].sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95


@pytest.mark.parametrize("different", [1, 3, 5])
def test_cluster_count_matches_distinct_profile_count(spark, different):
    feature_value = F.pow(100, F.least("id", F.lit(different - 1)))
    profiles = (
        spark.range(40)
        .select("id", feature_value, F.lit(1.0), F.lit(2.0))
        .toDF("stock_id", *FEATURE_COLUMNS)
    )
    assert set(values(cluster_profiles(profiles), "cluster")) == set(range(different))


def test_injected_anomalies_rank_highest(spark):
    rng, bars = np.random.default_rng(1), []
    for stock_id in range(6):
        closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.005 * (stock_id + 1), 120)))
        for bar, prev_close in zip(make_bar_series(stock_id, closes), [100, *closes]):
            open_price = prev_close * rng.normal(1, 0.003)
            range_factor = rng.uniform(1, 1.01)
            bounds = sorted([open_price, bar["close"]])
            prices = {
                "open": open_price,
                "low": bounds[0] / range_factor,
                "high": bounds[1] * range_factor,
            }
            bars.append({**bar, **prices, "volume": int(rng.lognormal(10, 0.3))})
    # Inject synthetic vendor errors: a misplaced decimal point in one high, a volume in the wrong unit, and a spike.
    bars[50]["high"] *= 10
    bars[300]["volume"] *= 1000
    bars[400] |= {
        field: bars[400][field] * 10 for field in ("open", "high", "low", "close")
    }

    scores = score_anomalies(make_dataframe(spark, CLEAN_BARS_SCHEMA, bars))
    day_after_spike = scores.where(
        (F.col("stock_id") == 3) & (F.col("trade_date") == bars[401]["trade_date"])
    )
    assert day_after_spike.first().score < 6
    top_anomalies = scores.where("position <= 3")
    assert values(top_anomalies, *FACT_KEY, "main_signal") == [
        (0, bars[50]["trade_date"], "range"),
        (2, bars[300]["trade_date"], "turnover"),
        (3, bars[400]["trade_date"], "gap"),
    ]


@pytest.mark.parametrize(
    "query, column",
    [
        (learning.volatility_forecast, "predicted"),
        (learning.sector_classifier, "predicted_sector"),
        (learning.stock_clusters, "cluster"),
        (learning.correction_risk, "score"),
        (learning.bar_anomaly_scores, "score"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query, column
):
    predictions = query(spark, awkward_dir).toPandas()[column]
    assert (
        len(predictions) > 0
        and predictions.notna().all()
        and not predictions.isin([np.inf]).any()
    )
    assert query(spark, empty_dir).isEmpty()
