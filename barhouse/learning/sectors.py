"""Predict a stock's sector from its daily returns and company name.

This is naive Bayes over two kinds of evidence: how well a sector's excess returns over the
market explain the stock's, and how typical the words in its name are of the sector. The model's
statistics are sums, so a stock's own contribution can be subtracted when it is scored. This
gives leave-one-out predictions from a single fit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.functions.numbers import clamp
from barhouse.operators.joins import salted_join
from barhouse.sources.scratch import materialise

# Pseudo-counts that limit the influence of small sectors and rare words.
SECTOR_SMOOTHING = 5.0
WORD_SMOOTHING = 10.0
# Returns are standardised per stock and clipped to this many standard deviations.
MAX_MOVE = 3.0


def predict_sectors(
    returns: DataFrame, stocks: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return the known and predicted sector of each stock with at least ``min_returns`` returns."""
    known_sector = F.when(F.col("sector") != "", F.col("sector")).alias("known_sector")
    labels = stocks.select("stock_id", known_sector, "company_name")
    z_scores = _standardise_returns(returns, min_returns).join(
        labels.drop("company_name"), "stock_id"
    )
    z_scores = materialise(z_scores, "standard-moves")
    eligible_stocks = materialise(
        labels.join(z_scores.select("stock_id").distinct(), "stock_id"),
        "classified-stocks",
    )
    sector_sizes = (
        _filter_labelled(eligible_stocks)
        .groupBy("sector")
        .agg(F.count("*").alias("members"))
    )

    evidence = (
        _compute_price_log_likelihoods(z_scores)
        .unionByName(_compute_name_log_odds(eligible_stocks, sector_sizes))
        .unionByName(
            _get_largest_sectors(eligible_stocks, sector_sizes),
            allowMissingColumns=True,
        )
        .groupBy("stock_id", "known_sector", "sector")
        .agg(F.sum("evidence").alias("evidence"))
    )
    prior = _leave_one_out_prior(sector_sizes)
    ranking_key = F.struct(F.col("evidence") + F.log(prior), prior, "sector")
    predictions = (
        salted_join(evidence, sector_sizes, ["sector"], ["stock_id"])
        .where(F.col("members") > _own_sector_indicator())
        .groupBy("stock_id")
        .agg(F.max(ranking_key)["sector"].alias("predicted_sector"))
    )
    return eligible_stocks.join(predictions, "stock_id", "left").drop("company_name")


def _own_sector_indicator() -> Column:
    """Return 1 if the candidate sector is the stock's known sector, otherwise 0."""
    return F.col("known_sector").eqNullSafe(F.col("sector")).cast("int")


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("known_sector", "sector").where(F.isnotnull("sector"))


def _leave_one_out_prior(sector_sizes: DataFrame) -> Column:
    other_stock_count = sector_sizes.agg(F.sum("members")).scalar() - F.isnotnull(
        "known_sector"
    ).cast("int")
    return F.try_divide(F.col("members") - _own_sector_indicator(), other_stock_count)


def _standardise_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    by_stock = Window.partitionBy("stock_id")
    inlier_return = F.col("ordinary")
    z_score = F.try_divide(
        inlier_return - F.avg(inlier_return).over(by_stock),
        F.stddev_pop(inlier_return).over(by_stock),
    )
    return (
        returns.withColumn(
            "ordinary", F.when(~is_extreme_move(), F.col("daily_return").cast("double"))
        )
        .withColumns(
            {"returns": F.count("daily_return").over(by_stock), "move": z_score}
        )
        .where(F.col("returns") >= min_returns)
        .select(
            "stock_id",
            "trade_date",
            clamp(F.col("move"), -MAX_MOVE, MAX_MOVE).alias("move"),
        )
    )


def _compute_price_log_likelihoods(z_scores: DataFrame) -> DataFrame:
    """Compute each daily return's log-likelihood ratio under the sector mean versus the market mean."""
    z_scores = z_scores.where(F.isnotnull("move"))
    by_date = Window.partitionBy("trade_date")
    daily_sector_stats = _filter_labelled(
        z_scores.groupBy("trade_date", "known_sector")
        .agg(F.sum("move").alias("total"), F.count("*").alias("traded"))
        .withColumn(
            "market", F.sum("total").over(by_date) / F.sum("traded").over(by_date)
        )
    )
    peer_count = F.col("traded") - _own_sector_indicator()
    peer_excess = (
        F.col("total")
        - _own_sector_indicator() * F.col("move")
        - peer_count * F.col("market")
    )
    expected_excess = peer_excess / (peer_count + SECTOR_SMOOTHING)
    log_likelihood_ratio = expected_excess * (
        F.col("move") - F.col("market") - expected_excess / 2
    )
    return (
        salted_join(
            z_scores,
            materialise(daily_sector_stats, "sector-days"),
            ["trade_date"],
            ["stock_id"],
        )
        .where(peer_count > 0)
        .select(
            "stock_id", "known_sector", "sector", log_likelihood_ratio.alias("evidence")
        )
    )


def _compute_name_log_odds(stocks: DataFrame, sector_sizes: DataFrame) -> DataFrame:
    """Compute the log-odds of each word in a company name, for each sector where another company uses it."""
    tokens = F.regexp_extract_all(
        F.lower("company_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    words = stocks.withColumn("word", F.explode(F.array_distinct(tokens)))
    word_counts = (
        _filter_labelled(words)
        .groupBy("word", "sector")
        .agg(F.count("*").alias("uses"))
    )
    word_counts = salted_join(word_counts, sector_sizes, ["sector"], ["word"])
    peer_word_count = F.col("uses") - _own_sector_indicator()
    log_odds = F.log1p(
        F.try_divide(
            peer_word_count, WORD_SMOOTHING * _leave_one_out_prior(sector_sizes)
        )
    )
    return (
        salted_join(words, word_counts, ["word"], ["stock_id"])
        .where(peer_word_count > 0)
        .select("stock_id", "known_sector", "sector", log_odds.alias("evidence"))
    )


def _get_largest_sectors(stocks: DataFrame, sector_sizes: DataFrame) -> DataFrame:
    """Pair each stock with the two largest sectors, as a fallback when it has no evidence.

    Two are needed because leaving the stock out may change which sector is largest.
    """
    largest_sectors = sector_sizes.orderBy(F.desc("members"), F.desc("sector")).limit(2)
    sector_names = largest_sectors.agg(F.collect_list("sector")).scalar()
    candidates = stocks.select("stock_id", "known_sector", sector_names.alias("sector"))
    return candidates.withColumn("sector", F.explode("sector"))
