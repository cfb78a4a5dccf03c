"""Batch substring search over stocks, using an n-gram inverted index to avoid a cross join.

Symbols and company names are split into n-grams of several sizes. A search term can only match a stock
that has all of its n-grams, so candidates are joined on the rarest one and checked against the full term.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import salted_join
from barhouse.operators.staging import active_stocks
from barhouse.session import repartition_by_key
from barhouse.sources.scratch import materialise

# Each search term uses the largest n-gram size that fits its length. Size 0 handles the empty string.
NGRAM_SIZES = [0, 1, 2, 3, 5, 8]


def normalise_search_term(search_text: Column) -> Column:
    """Trim and lowercase the search text, treating null as an empty string."""
    return F.lower(F.trim(F.coalesce(search_text, F.lit(""))))


def matches_text(term: Column) -> Column:
    """Check whether the symbol or company name contains ``term``. A match never spans both columns."""
    return F.lower("symbol").contains(term) | F.lower("company_name").contains(term)


def search_stocks(api_requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Match each distinct search term to the active stocks whose symbol or company name contains it.

    Matching is case-insensitive and literal (no wildcards). An empty term matches all active stocks.
    """
    searches = api_requests.where(F.col("route") == "search")
    terms = searches.select(
        normalise_search_term(F.col("search_text")).alias("needle")
    ).distinct()
    ngram_size = F.array_max(
        F.filter(F.lit(NGRAM_SIZES), lambda size: size <= F.length("needle"))
    )
    term_ngrams = _explode_ngrams(
        terms.withColumn("width", ngram_size), "needle"
    ).select("needle", "gram")
    term_ngrams = materialise(term_ngrams, "needle-grams")

    stock_names = active_stocks(stocks).select("stock_id", "symbol", "company_name")
    search_fields = F.array(F.lower("symbol"), F.lower("company_name"))
    texts = repartition_by_key(stock_names, "stock_id").select(
        "stock_id", F.explode(search_fields).alias("text")
    )
    stock_ngrams = _explode_ngrams(
        texts.withColumn("width", F.explode(F.lit(NGRAM_SIZES))), "text"
    )
    requested_ngrams = term_ngrams.select("gram").distinct()
    postings = salted_join(
        stock_ngrams.select("gram", "stock_id"),
        requested_ngrams,
        ["gram"],
        ["stock_id"],
    )
    postings = materialise(postings.distinct(), "gram-postings")

    rarest_ngrams = (
        salted_join(
            term_ngrams, postings.groupBy("gram").count(), ["gram"], ["needle"], "left"
        )
        .groupBy("needle")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
    )
    return (
        salted_join(
            postings.join(stock_names, "stock_id"),
            rarest_ngrams,
            ["gram"],
            ["stock_id"],
        )
        .where(matches_text(F.col("needle")))
        .select("needle", *stock_names.columns)
    )


def _explode_ngrams(df: DataFrame, text_column: str) -> DataFrame:
    """Explode ``text_column`` into one row per n-gram (``gram``), using each row's ``width`` as the size."""
    last_start = F.when(F.col("width") == 0, 1).otherwise(
        F.length(text_column) - F.col("width") + 1
    )
    offsets = df.where(last_start >= 1).withColumn(
        "at", F.explode(F.sequence(F.lit(1), last_start))
    )
    return offsets.withColumn("gram", F.substr(text_column, "at", "width"))
