"""Tests for split receipt matching, using synthetic payouts and bank credits with known matches."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

from tests.scenarios import SourceDataBuilder, days
from tests.support import collect_dicts
from tieout.operators.insights import split_receipts, subset_sum
from tieout.operators.insights.subset_sum import find_simplest_solution
from tieout.queries import insights

START_DATE = date(2026, 1, 5)


def unbanked(builder, settlement_id, net, settlement_date, reference):
    values = {
        "settlement_date": settlement_date,
        "net_payout_minor": net,
        "status": "PAID",
        "bank_reference": reference,
    }
    builder.add("settlements", settlement_id=settlement_id, **values)


def get_payout_outcomes(spark, input_dir):
    """Return [outcome, reason, *credit amounts] for each payout, asserting that no credit is matched twice."""
    rows = collect_dicts(
        insights.split_receipt_matching(spark, input_dir).orderBy("amount_minor")
    )
    matched_credit_ids = [
        row["bank_transaction_id"] for row in rows if row["bank_transaction_id"]
    ]
    assert len(matched_credit_ids) == len(set(matched_credit_ids))
    outcomes = {}
    for row in rows:
        outcome = outcomes.setdefault(
            row["settlement_id"], [row["outcome"], row["reason"]]
        )
        outcome += [row["amount_minor"]] if row["bank_transaction_id"] else []
    return outcomes


def test_assigns_expected_match_outcomes_and_reasons(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.sale()
    referenced_credits = [
        (100, 0, "remit 71"),
        (200, 9, "Remit-71"),
        (350, 30, " REMIT71"),
    ]
    instalments = [(10_000 + n, n, "remit-73") for n in range(40)]
    unreferenced_credits = [(1000 + 2 * n, 1, None) for n in range(30)]
    base_amounts = [1100, 1700, 2200, 901, 1303, 2905]
    # Settlement ID -> (net payout, bank reference, credits as (amount, delay in days, reference), expected result).
    cases = {
        "stray": (
            650,
            "REMIT-71",
            [*referenced_credits, (41, 1, "remit-71")],
            ["MATCHED", "REFERENCE", 100, 200, 350],
        ),
        "buried": (
            9,
            "REMIT-72",
            [(4, 0, "for REMIT-72\nlot 3"), (5, 0, "remit/72")],
            ["MATCHED", "REFERENCE", 4, 5],
        ),
        "many": (
            400_780,
            "REMIT-73",
            [*instalments, (7, 3, "remit-73"), (11, 20, "remit-73")],
            ["MATCHED", "REFERENCE", *range(10_000, 10_040)],
        ),
        "cut": (
            90,
            "REMIT-7400",
            [(30, 0, "REMIT-74"), (60, 4, "REMIT-74")],
            ["MATCHED", "CUT_REFERENCE", 30, 60],
        ),
        "three": (
            9,
            None,
            [(1, 0, None), (2, 1, "NO REFERENCE"), (6, 4, "")],
            ["MATCHED", "PROVIDER_DATE", 1, 2, 6],
        ),
        "either": (
            70,
            None,
            [(70, 2, None), (30, 0, None), (40, 0, None)],
            ["AMBIGUOUS", "SEVERAL_COMBINATIONS"],
        ),
        "crowd": (
            5100,
            None,
            unreferenced_credits,
            ["AMBIGUOUS", "SEVERAL_COMBINATIONS"],
        ),
        "odd net": (
            5101,
            None,
            unreferenced_credits,
            ["UNEXPLAINED", "NO_COMBINATION"],
        ),
        "small": (
            5000,
            "REMIT-78",
            [(n, 0, "remit-78") for n in base_amounts],
            ["MATCHED", "REFERENCE", *base_amounts[:3]],
        ),
        "large": (
            500_000,
            "REMIT-79",
            [(100 * n, 0, "remit-79") for n in base_amounts],
            ["MATCHED", "REFERENCE", *(100 * n for n in base_amounts[:3])],
        ),
        "twin": (
            80,
            "REMIT-76",
            [(80, 0, "remit-76")],
            ["AMBIGUOUS", "CONTESTED_CREDIT"],
        ),
        "too late": (
            811,
            None,
            [(800, 0, None), (11, 5, None)],
            ["UNEXPLAINED", "NO_COMBINATION"],
        ),
        "other number": (
            55,
            "REMIT-77",
            [(55, 0, "REMIT-770"), (55, 0, "Bill 4")],
            ["UNEXPLAINED", "NO_CREDIT"],
        ),
        "nothing due": (0, None, [], ["UNEXPLAINED", "NO_POSITIVE_NET"]),
    }
    for i, (settlement_id, (net, reference, credits, _)) in enumerate(cases.items()):
        unbanked(builder, settlement_id, net, START_DATE + days(10 * i), reference)
        for cents, delay_days, credit_reference in credits:
            builder.credit(
                cents, START_DATE + days(10 * i + delay_days), credit_reference
            )
    unbanked(builder, "undated twin", 80, None, "REMIT-76")
    builder.credit(None, None, None)
    expected = {settlement_id: case[-1] for settlement_id, case in cases.items()}
    assert get_payout_outcomes(spark, builder.write(tmp_path)) == expected | {
        "undated twin": expected["twin"]
    }


def test_unrelated_credits_are_not_matched(spark, tmp_path):
    builder = SourceDataBuilder()
    rng = random.Random(4)
    builder.sale()
    for i in range(200):
        unbanked(
            builder,
            f"p{i}",
            rng.randrange(2000, 20_000),
            START_DATE + days(i % 5),
            f"REMIT-9{i}",
        )
    for _ in range(2000):
        credit = builder.credit(
            rng.randrange(1, 15_000), START_DATE + days(rng.randrange(9)), None
        )
        credit["counterparty"] = rng.choice(["A tenant", "A customer", None])
    outcomes = get_payout_outcomes(spark, builder.write(tmp_path))
    assert list(outcomes.values()) == [["UNEXPLAINED", "NO_CREDIT"]] * 200


def test_subset_sum_matches_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        credits = [
            rng.randint(1, rng.choice([6, 60, 600])) for _ in range(rng.randint(1, 10))
        ]
        net = sum(rng.sample(credits, rng.randint(1, len(credits)))) + rng.choice(
            [0, 0, 1]
        )
        solutions = [
            subset
            for size in range(len(credits))
            for subset in combinations(credits, size + 1)
            if sum(subset) == net
        ]
        sizes = [min(len(subset), len(credits) - len(subset)) for subset in solutions]
        simplest_solutions = [
            Counter(subset)
            for subset, size in zip(solutions, sizes)
            if size == min(sizes)
        ]
        actual = find_simplest_solution(
            Counter(amount for amount in credits if amount <= net), net, len(credits)
        )
        assert (actual and actual[:2]) == (
            (min(sizes), min(len(simplest_solutions), 2)) if solutions else None
        )
        assert not actual or actual.amounts in simplest_solutions


def test_subset_sum_finds_twelve_of_thirty_large_credits():
    credits = random.Random(6).sample(range(10**12), 30)
    assert find_simplest_solution(Counter(credits), sum(credits[:12]), 30) == (
        12,
        1,
        Counter(credits[:12]),
    )


def test_bitset_search_matches_sum_enumeration_on_dense_groups(monkeypatch):
    rng = random.Random(7)
    groups = [
        (Counter(rng.choices(range(200, 3000), k=24)), rng.randrange(3000, 20_000), 24)
        for _ in range(80)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(subset_sum, "_FEW_PARTS", 0)
        enumerated_solutions = [find_simplest_solution(*group) for group in groups]
    monkeypatch.delattr(subset_sum, "_sums")
    assert {solution.ways for solution in enumerated_solutions if solution} == {1, 2}
    for (amount_counts, net, n_credits), expected in zip(groups, enumerated_solutions):
        actual = find_simplest_solution(amount_counts, net, n_credits)
        assert (actual and actual[:2]) == (expected and expected[:2])
        assert not actual or (
            actual.amounts <= amount_counts and sum(actual.amounts.elements()) == net
        )


def test_same_day_payouts_are_searched_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    builder = SourceDataBuilder()
    search_results = []
    original_search = split_receipts._search
    builder.sale()
    for i in range(60):
        unbanked(builder, f"p{i}", 1000 + i, START_DATE, None)
        builder.credit(1000 + i, START_DATE, None)

    def capture_search(*dfs):
        search_results.append(original_search(*dfs))
        return search_results[-1]

    monkeypatch.setattr(split_receipts, "_CLAIMS_PER_TASK", 10)
    monkeypatch.setattr(split_receipts, "_search", capture_search)
    outcomes = get_payout_outcomes(spark, builder.write(tmp_path))
    assert outcomes == {
        f"p{i}": ["MATCHED", "PROVIDER_DATE", 1000 + i] for i in range(60)
    }
    assert search_results[0].selectExpr("spark_partition_id()").distinct().count() > 1
