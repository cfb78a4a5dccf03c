"""Tests for watchlist logic against reference implementations: sequential replay and all-pairs comparison."""

from collections import defaultdict
from random import Random

import pytest

from barhouse.analytics import portfolios
from barhouse.analytics.co_watching import find_co_watched_stocks
from barhouse.queries.jobs import watchlist_apply
from barhouse.queries.watchlists import watchlist_outcomes, watchlist_risk
from barhouse.schemas import WATCHLIST
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, make_dataframe, values


def replay_requests(tables):
    """Return each request's outcome and the final watchlist entries with their ID (None if new) and timestamp."""
    entries = {
        (row["user_id"], row["stock_id"]): (row["watchlist_id"], row["added_on"])
        for row in tables["watchlist"]
    }
    requests_by_id = {
        row["call_id"]: row for row in tables["api_requests"] if "watch" in row["route"]
    }
    outcomes = {}
    for request in sorted(
        requests_by_id.values(), key=lambda row: (row["requested_at"], row["call_id"])
    ):
        symbol = (request["symbol"] or "").strip(" ")
        matching_stocks = (
            row for row in tables["stocks"] if row["symbol"].upper() == symbol.upper()
        )
        keys = sorted((request["user_id"], row["stock_id"]) for row in matching_stocks)
        if not 1 <= len(symbol) <= 20:
            outcome = "invalid"
        elif request["route"] == "watch_remove":
            outcome = (
                "removed"
                if [entries.pop(key) for key in keys if key in entries]
                else "not_found"
            )
        elif not keys:
            outcome = "unknown"
        else:
            outcome = "already_present" if keys[0] in entries else "added"
            entries.setdefault(keys[0], (None, request["requested_at"]))
        outcomes[request["call_id"]] = outcome
    return outcomes, entries


def test_outcomes_and_entries_match_sequential_replay(spark, awkward_dir):
    expected_outcomes, expected_entries = replay_requests(generate_edge_case_tables())
    assert (
        dict(values(watchlist_outcomes(spark, awkward_dir), "call_id", "outcome"))
        == expected_outcomes
    )

    columns = ("user_id", "stock_id", "watchlist_id", "added_on", "is_new")
    rows = values(watchlist_apply(spark, awkward_dir), *columns)
    actual = {
        (user, stock): (None if is_new else row_id, added_on)
        for user, stock, row_id, added_on, is_new in rows
    }
    assert actual == expected_entries
    assert len({row[2] for row in rows}) == len(expected_entries)


def expected_similar_stocks(watchlists):
    watchers_by_stock = defaultdict(set)
    for user, stocks in enumerate(watchlists):
        for stock in stocks:
            watchers_by_stock[stock].add(user)
    for stock, watchers in sorted(watchers_by_stock.items()):
        pairs = [
            (
                -len(watchers & other_watchers) / len(watchers | other_watchers),
                -len(watchers & other_watchers),
                other_stock,
            )
            for other_stock, other_watchers in watchers_by_stock.items()
            if other_stock != stock and len(watchers & other_watchers) >= 2
        ]
        for rank, (neg_similarity, neg_shared_count, other_stock) in enumerate(
            sorted(pairs)[:5], 1
        ):
            yield stock, rank, other_stock, -neg_shared_count, -neg_similarity


@pytest.mark.parametrize(
    "long_lengths", [[120], [120, 110, 60, 60], [30] * 70], ids=["one", "few", "many"]
)
def test_co_watch_counts_are_exact_with_skewed_watchlist_sizes(spark, long_lengths):
    rng = Random(len(long_lengths))
    lengths = [*long_lengths, *(rng.randrange(1, 6) for _ in range(80))]
    watchlists = [rng.sample(range(120), length) for length in lengths]
    rows = [
        {"user_id": user, "stock_id": stock}
        for user, stocks in enumerate(watchlists)
        for stock in stocks
    ]

    actual_df = find_co_watched_stocks(
        make_dataframe(spark, WATCHLIST, rows), long_list=10, block_rows=16
    )
    assert values(actual_df, *actual_df.columns) == list(
        expected_similar_stocks(watchlists)
    )


def test_risk_is_unchanged_when_watchlists_are_sharded(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(portfolios, "ENTRIES_PER_SHARE", 3)
    assert_matches_sql(
        watchlist_risk(spark, awkward_dir), awkward_dir, "watchlist_risk"
    )
