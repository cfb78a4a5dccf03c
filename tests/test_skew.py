"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

from itertools import combinations, groupby, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barhouse.operators.components import connected_components
from barhouse.operators.joins import _hot_keys, salted_join
from barhouse.operators.ordering import OrderedRows, with_position
from barhouse.operators.tiles import compare_in_tiles
from barhouse.schemas import LONG, TEXT, table
from tests.support import make_dataframe, get_physical_plan, values

ITEMS_SCHEMA = table(team=TEXT, rank=LONG, value=LONG)


@pytest.fixture(scope="module")
def items():
    rng = Random(5)
    teams = ["hot"] * 2000 + [None] * 1000 + [f"team {n % 400}" for n in range(1000)]
    ranks = rng.sample(range(-(10**9), 10**9), len(teams))
    return [
        {"team": team, "rank": rank, "value": rng.choice([None, 1, 2, 3])}
        for team, rank in zip(teams, ranks)
    ]


@pytest.mark.parametrize("session_name", ["spark", "as_if_large"])
def test_row_number_lag_and_lead_match_in_memory_sort(request, session_name, items):
    expected = []
    sorted_items = sorted(items, key=lambda item: (str(item["team"]), item["rank"]))
    for _, group_rows in groupby(sorted_items, key=lambda item: item["team"]):
        group_rows = list(group_rows)
        padded = [None, *(row["value"] for row in group_rows), None]
        for position, row in enumerate(group_rows, 1):
            lag_and_lead = padded[position - 1], padded[position + 1]
            expected.append((row["rank"], position, len(group_rows), *lag_and_lead))

    df = make_dataframe(request.getfixturevalue(session_name), ITEMS_SCHEMA, items)
    scanned = OrderedRows.of(df, ["team"], ["rank"]).scan(F.col("value")).rows
    actual = values(scanned, "rank", "position", "group_size", "previous", "following")
    assert actual == sorted(expected)


def test_only_oversized_groups_are_sliced(as_if_large, items):
    sliced = OrderedRows.of(
        make_dataframe(as_if_large, ITEMS_SCHEMA, items), ["team"], ["rank"]
    ).sliced
    sizes = values(sliced.groupBy("team", sliced.columns[-1]).count(), "team", "count")
    assert max(size for _, size in sizes) < len(items) / 5
    assert sum(team not in ("hot", None) for team, _ in sizes) == 400


def test_rows_with_identical_timestamps_are_split_across_slices(as_if_large):
    df = as_if_large.range(4000).withColumn(
        "at", F.timestamp_micros(F.lit(123_456_789))
    )
    sliced = OrderedRows.of(df, [], ["at", "id"]).sliced
    assert max(values(sliced.groupBy(sliced.columns[-1]).count(), "count")) < 1000


def test_small_input_needs_one_shuffle_and_no_join(spark, items):
    plan = get_physical_plan(
        with_position(make_dataframe(spark, ITEMS_SCHEMA, items), ["team"], ["rank"])
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_global_row_numbers_are_consecutive_across_slices(as_if_large, items):
    numbered = with_position(
        make_dataframe(as_if_large, ITEMS_SCHEMA, items), [], ["rank"]
    )
    positions = [position for _, position in values(numbered, "rank", "position")]
    assert positions == list(range(1, len(items) + 1))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, items, how):
    facts = make_dataframe(as_if_large, ITEMS_SCHEMA, items)
    teams = [
        {"team": team, "note": n}
        for n, team in enumerate(["hot", "hot", None, "team 1", "none"])
    ]
    lookup = make_dataframe(as_if_large, table(team=TEXT, note=LONG), teams)
    unsalted = facts.join(lookup, "team", how)
    salted = salted_join(facts, lookup, ["team"], ["rank"], how)
    assert values(salted, *unsalted.columns) == values(unsalted, *unsalted.columns)


def test_salted_join_broadcasts_only_small_lookups_and_salts_only_hot_keys(
    spark, as_if_large
):
    def get_join_plan(session, key_expr="if(id % 3 = 0, 0, id)", **options):
        facts = session.range(30_000).selectExpr(f"{key_expr} AS id", "id AS serial")
        return get_physical_plan(
            salted_join(facts, session.range(10), ["id"], ["serial"], **options)
        )

    assert "Broadcast" in get_join_plan(spark) and "explode" not in get_join_plan(spark)
    for salted_plan in (
        get_join_plan(as_if_large),
        get_join_plan(spark, may_broadcast=False),
    ):
        assert "Broadcast" not in salted_plan and "explode" in salted_plan
    assert "explode" not in get_join_plan(as_if_large, "id")


def test_salt_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "600")
    assert _hot_keys(session.range(30_000), F.expr("if(id % 3 = 0, 0, id)")) == {
        0: pytest.approx(200, abs=2)
    }


def test_each_pair_is_compared_in_exactly_one_tile_unless_both_rows_are_passive(spark):
    def generate_pairs(left, right):
        id_pairs = (
            combinations(left["id"], 2)
            if left is right
            else product(left["id"], right["id"])
        )
        return {
            "pair": pa.array(
                [sorted((a.as_py(), b.as_py())) for a, b in id_pairs],
                pa.list_(pa.int64()),
            )
        }

    df = spark.range(60).selectExpr(
        "id", "least(id DIV 5, 4) AS team", "id % 7 < 5 AS passive"
    )
    result = compare_in_tiles(
        df, ["team"], "id", generate_pairs, "pair array<long>", block_rows=6
    )
    row_pairs = combinations(df.collect(), 2)
    expected = [
        [a.id, b.id]
        for a, b in row_pairs
        if a.team == b.team and not (a.passive and b.passive)
    ]
    assert values(result, "pair") == expected


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_connected_components_handles_long_chain_star_and_isolated_node(
    spark, edges_per_task
):
    edge_pairs = (
        [(n, n + 1) for n in range(199)]
        + [(200, n) for n in range(201, 300)]
        + [(300, 300)]
    )
    edges = make_dataframe(
        spark, table(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edge_pairs]
    )
    labelled = connected_components(
        spark.range(301).toDF("node"), edges, edges_per_task
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assert values(component_stats, "first", "size") == [(0, 200), (200, 100), (300, 1)]
