"""Test the general-purpose operators against brute-force reference results."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest

from tests.scenarios import days
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout.functions import money
from tieout.functions.aggregates import (
    unique_value_or_null,
    single_match_or_null,
    strict_sum,
    total,
)
from tieout.operators import joins
from tieout.operators.graph import resolve_chain_ends, connected_components
from tieout.operators.merge import count_changes, diff_tables
from tieout.operators.ordering import lower_median, with_running_total


@pytest.fixture
def several_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_money_rounds_once_with_ties_away_from_zero(spark):
    result_df = spark.range(1).selectExpr(
        money.convert_currency(
            money.to_money("1"), f"CAST(0.00499996 AS {money.RATE_TYPE})"
        ),
        money.convert_currency(
            money.to_money("-1"), f"CAST(0.005 AS {money.RATE_TYPE})"
        ),
        money.from_minor_units("999999999999999999"),
        money.scale_minor_units("-5", "0.5BD"),
        money.invert_rate(f"CAST(0 AS {money.RATE_TYPE})"),
    )
    assert tuple(result_df.first()) == (
        0,
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
        -3,
        None,
    )


def test_aggregates_distinguish_unique_value_from_single_row(spark):
    groups = {
        "one": [1],
        "equal": [1, 1],
        "differing": [1, 2],
        "partial": [1, None],
        "blank": [None],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k STRING, v BIGINT",
    )
    agg_exprs = ", ".join(
        [
            unique_value_or_null("v"),
            single_match_or_null("v", "true"),
            strict_sum("v"),
            total("v"),
        ]
    )
    df.createOrReplaceTempView("groups")
    assert set(bag(spark.sql(f"SELECT k, {agg_exprs} FROM groups GROUP BY k"))) == {
        ("one", 1, 1, 1, 1),
        ("equal", 1, None, 2, 2),
        ("differing", None, None, 3, 3),
        ("partial", 1, None, None, 1),
        ("blank", None, None, None, 0),
    }


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_asof_join_matches_latest_observation_on_or_before_date(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    start = date(2026, 1, 1)
    series = [("a", start + days(offset)) for offset in (0, 1, 4, 11, 19, 28, 60)]
    series += [("b", date(1900, 1, 1)), ("b", start + days(5))]
    lookup_dates = [
        None,
        date(9999, 12, 31),
        *(start + days(offset) for offset in range(-2, 65)),
    ]
    rows = [(key, day) for key in ("a", "b", "c", None) for day in lookup_dates]
    joined_df = joins.asof_join(
        create_df(spark, rows, "k STRING, day DATE"),
        create_df(spark, series, "k STRING, seen DATE"),
        "k",
        "day",
        "seen",
    )
    assert bag(joined_df) == Counter(
        (
            key,
            day,
            max(
                (
                    obs_date
                    for k, obs_date in series
                    if k == key and day and obs_date <= day
                ),
                default=None,
            ),
        )
        for key, day in rows
    )


def test_running_totals_span_partitions_and_reset_per_group(spark, several_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randint(-5, 9))
        for position in range(500)
    ]
    expected = Counter()
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(weight for _, _, weight in group_rows))
        expected.update(
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        )
    shuffled_df = create_df(
        spark, rng.sample(rows, len(rows)), "k STRING, place BIGINT, weight BIGINT"
    )
    assert (
        bag(with_running_total(shuffled_df, "weight", ["place"], within=["k"]))
        == expected
    )


def test_lower_median(spark, several_partitions):
    counts = [
        ("odd", 1, 1),
        ("odd", 2, 1),
        ("odd", 3, 1),
        ("even", 1, 2),
        ("even", 9, 2),
        ("top", 1, 2),
        ("top", 5, 3),
    ]
    medians_df = lower_median(
        create_df(spark, counts, "k STRING, v BIGINT, n BIGINT"), "v", "n", by="k"
    )
    assert collect_by_key(medians_df, "k", "median") == {"odd": 2, "even": 1, "top": 5}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (150, 150),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        create_df(spark, edges, "node BIGINT, neighbour BIGINT")
    )
    assert bag(components_df) == Counter(
        (node, label) for node, label in labels.items() if node != label
    )


def test_resolve_chain_ends_handles_long_chains_and_detects_cycles(spark):
    edges = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
        105: None,
    }
    resolved = collect_dicts(
        resolve_chain_ends(create_df(spark, edges.items(), "node BIGINT, next BIGINT"))
    )
    assert {row["node"] for row in resolved if row["is_endless"]} == {
        100,
        101,
        102,
        103,
        104,
    }
    assert {
        row["node"]: (row["chain_end"], row["hops"])
        for row in resolved
        if not row["is_endless"]
    } == {
        105: (None, 1),
        **{node: (70, 70 - node) for node in range(70)},
    }


def test_table_diff_compares_by_key_with_null_safe_equality(spark):
    schema = "k STRING, a STRING, b STRING"
    before_df = create_df(
        spark, [("same", None, "x"), ("moved", "x", None), ("gone", None, None)], schema
    )
    after_df = create_df(
        spark, [("same", None, "x"), ("moved", None, "x"), ("new", None, None)], schema
    )
    assert set(bag(diff_tables(before_df, after_df, ["k"], ["a", "b"]))) == {
        ("moved", "CHANGED", "a,b"),
        ("gone", "MISSING", None),
        ("new", "UNEXPECTED", None),
    }
    assert tuple(count_changes(before_df, after_df, "k", ["a", "b"]).first()) == (3, 3)
