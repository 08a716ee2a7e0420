"""Match payouts that have no receipt to combinations of credits. Both inputs come from :mod:`.receipts`.

Matching on amounts alone gives too many false positives, so a credit is a candidate only with supporting evidence:

- ``REFERENCE``: it contains the payout's reference, ignoring case, punctuation and surrounding text;
- ``CUT_REFERENCE``: it is from the provider, is booked within the date window and has a prefix of that reference;
- ``PROVIDER_DATE``: it is from the provider, is booked within the date window and has no digits in its reference.

Each evidence level, together with the stronger ones, defines one candidate group for an exact subset-sum search.
A group is represented as counts per amount up to the net payout, so the net bounds its size.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.functions.sql import case_when, first_matching_label, literal, named_columns
from tieout.operators.insights.receipts import reference_words
from tieout.operators.insights.subset_sum import find_simplest_solution
from tieout.operators.joins import lookup_join
from tieout.sources.scratch import materialize

_EVIDENCE_BY_RANK = {0: "REFERENCE", 1: "CUT_REFERENCE", 2: "PROVIDER_DATE"}
_GROUP_KEYS = ["claim", "rank"]

# Payouts on the same day share candidate credits, so they are bucketed and the credits are sent once per bucket.
_BUCKETS_PER_DAY = 16
_CLAIMS_PER_TASK = 1000


def _match_key_struct(rank: str, text: str, day: str = "NULL") -> str:
    return f"named_struct('rank', {rank}, 'text', {text}, 'day', CAST({day} AS DATE)) AS clue"


def _distinct_sizes(df: DataFrame, size: str) -> str:
    """Collect distinct string lengths or word counts into a SQL array. The longest string bounds the result size."""
    sizes = (
        df.selectExpr(f"{size} AS size").filter("size IS NOT NULL").distinct().collect()
    )
    return f"CAST(array({', '.join(str(row.size) for row in sizes)}) AS ARRAY<INT>)"


def _index_credits_by_key(payouts: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per credit and match key (``clue``) that a payout can use to look it up."""
    word_counts = _distinct_sizes(payouts, "reference_words")
    ngrams = f"flatten(transform({word_counts}, n -> transform(words, (word, at) -> array_join(slice(words, at + 1, n), ''))))"
    reference_matches = (
        credits.selectExpr("*", f"{reference_words('payment_reference')} AS words")
        .selectExpr(
            "bank_transaction_id",
            "amount_minor",
            f"explode(array_union({ngrams}, array(reference))) AS quoted",
        )
        .transform(
            lookup_join,
            payouts.select("reference").distinct(),
            "quoted",
            "reference",
            "left_semi",
        )
    )
    provider_credits = (
        credits.filter("is_from_provider AND booking_date IS NOT NULL")
        .join(reference_matches, "bank_transaction_id", "left_anti")
        .selectExpr("*", "IF(reference RLIKE '[0-9]', reference, '') AS quoted")
    )
    dated_key = _match_key_struct("IF(quoted = '', 2, 1)", "quoted", "booking_date")
    return reference_matches.selectExpr(
        "bank_transaction_id", "amount_minor", _match_key_struct("0", "quoted")
    ).union(
        provider_credits.selectExpr("bank_transaction_id", "amount_minor", dated_key)
    )


def _find_candidate_keys(
    claims: DataFrame, offers: DataFrame, max_days: int
) -> DataFrame:
    """Return each claim's match keys that occur in the credit index ``offers``, with their credit ``count``."""
    prefix_lengths = _distinct_sizes(
        offers.filter("clue.rank > 0"), "length(clue.text)"
    )
    dated_keys = (
        claims.selectExpr("*", f"explode({prefix_lengths}) AS cut")
        .filter("cut = 0 OR cut < length(reference)")
        .selectExpr(
            "*",
            f"explode(sequence(settlement_date, settlement_date + {max_days})) AS day",
        )
        .selectExpr(
            "claim",
            "net",
            _match_key_struct(
                "IF(cut = 0, 2, 1)", "coalesce(left(reference, cut), '')", "day"
            ),
        )
    )
    credit_counts = offers.groupBy("clue").agg(*named_columns(count="count(*)"))
    claim_keys = claims.selectExpr(
        "claim", "net", _match_key_struct("0", "reference")
    ).union(dated_keys)
    return lookup_join(claim_keys, credit_counts, "clue", how="inner")


def _search(claims: DataFrame, requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Run the subset-sum search for each claim, using its candidate keys ``requests`` and the credit index ``offers``.

    For each solvable claim, return the number of simplest ``solutions`` at the strongest evidence level and the
    ``amounts`` of one of them. A solution is simple if it includes or excludes few of the group's credits, so a
    receipt may be split into any number of credits.
    """

    def solve_claim(
        claim: str,
        net: int,
        keys: list[dict],
        amounts_by_key: dict[str, list[tuple[int, int]]],
    ) -> dict | None:
        amount_counts, n_credits = Counter(), 0
        for rank in sorted({key["rank"] for key in keys}):
            for key in (key for key in keys if key["rank"] == rank):
                amounts = amounts_by_key[key["name"]]
                amount_counts.update(dict(amounts[: bisect_left(amounts, (net + 1,))]))
                n_credits += key["count"]
            if solution := find_simplest_solution(amount_counts, net, n_credits):
                n_combinations = (
                    2 * sum(comb(n_credits, size) for size in range(solution.size + 1))
                    - 1
                )
                result = {
                    "rank": rank,
                    "solutions": solution.ways,
                    "amounts": list(solution.amounts),
                }
                return {
                    "claim": claim,
                    **result,
                    "chance": min(n_combinations, net) / net,
                }
        return None

    def solve_bucket(claims_table: pa.Table, credits_table: pa.Table) -> pa.Table:
        amounts_by_key = defaultdict(list)
        for row in credits_table.sort_by("amount").to_pylist():
            amounts_by_key[row["name"]].append((row["amount"], row["count"]))
        results = (
            solve_claim(row["claim"], row["net"], row["clues"], amounts_by_key)
            for row in claims_table.to_pylist()
        )
        return pa.Table.from_pylist(list(filter(None, results)))

    salt = f"IF(settlement_date IS NULL, xxhash64(claim), pmod(xxhash64(claim), {_BUCKETS_PER_DAY}))"
    bucketed_keys = requests.join(
        claims.selectExpr("claim", f"xxhash64(settlement_date, {salt}) AS bundle"),
        "claim",
    )
    bucketed_claims = bucketed_keys.groupBy("bundle", "claim", "net").agg(
        *named_columns(
            clues="collect_list(struct(to_json(clue) AS name, clue.rank, count))"
        )
    )
    bucketed_credits = (
        bucketed_keys.groupBy("clue", *named_columns(for_bundle="bundle"))
        .agg(*named_columns(largest_net="max(net)"))
        .join(
            offers.groupBy("clue", *named_columns(amount="amount_minor")).count(),
            "clue",
        )
        .filter("amount <= largest_net")
        .selectExpr("for_bundle", "to_json(clue) AS name", "amount", "count")
    )
    # The data is small but compute-heavy, so adaptive query execution would coalesce it into a single partition.
    n_partitions = max(
        claims.sparkSession.sparkContext.defaultParallelism,
        claims.count() // _CLAIMS_PER_TASK,
    )
    return (
        bucketed_claims.repartition(n_partitions, "bundle")
        .groupBy("bundle")
        .cogroup(
            bucketed_credits.repartition(n_partitions, "for_bundle").groupBy(
                "for_bundle"
            )
        )
        .applyInArrow(
            solve_bucket,
            "claim STRING, rank BIGINT, solutions BIGINT, amounts ARRAY<BIGINT>, chance DOUBLE",
        )
    )


def _find_conflicting_claims(allocations: DataFrame) -> DataFrame:
    """Return the claims that share a credit with another claim that has equal or stronger evidence."""
    best_by_credit = (
        allocations.groupBy("bank_transaction_id", "rank")
        .agg(*named_columns(claims="sum(claimants)"))
        .groupBy("bank_transaction_id")
        .agg(*named_columns(best="min(struct(rank, claims))"))
    )
    conflicts = lookup_join(allocations, best_by_credit, "bank_transaction_id").filter(
        "rank > best.rank OR best.claims > 1"
    )
    return conflicts.selectExpr("claim", "true AS is_contested").distinct()


def match_split_receipts(
    payouts: DataFrame, credits: DataFrame, max_days: int
) -> DataFrame:
    """Match each unmatched payout to a set of credits that sum to its net amount.

    Return one row per matched credit, plus one row with null credit columns for each remaining payout.
    The ``outcome`` is ``MATCHED``, with the weakest evidence level used as its ``reason``, or:

    - ``AMBIGUOUS``: ``SEVERAL_COMBINATIONS`` match, or another payout needs a ``CONTESTED_CREDIT`` on equal or
      stronger evidence;
    - ``UNEXPLAINED``: there is ``NO_POSITIVE_NET``, ``NO_CREDIT`` with evidence, or ``NO_COMBINATION``.

    No credit is used twice, and ties are never broken by ID or at random. An arbitrary sum equals a net of ``n``
    cents with a probability of about ``1 / n``, so ``chance_of_coincidence`` is the number of combinations at least as
    simple as the match, divided by the net. A high value means that only the evidence supports the match.
    """
    # Payouts with the same reference, date and net are indistinguishable, so deduplicate them into one claim.
    dedup_key = "struct(reference, settlement_date, net_payout_minor AS net) AS terms"
    payouts = materialize(payouts.selectExpr("*", dedup_key))
    claims = materialize(
        payouts.filter("net_payout_minor > 0")
        .groupBy("terms")
        .agg(*named_columns(claim="min(settlement_id)", claimants="count(*)"))
    )
    credits = materialize(credits.filter("amount_minor > 0"))
    credit_index = materialize(_index_credits_by_key(payouts, credits))
    flat_claims = claims.select("claim", "terms.*")
    candidate_keys = materialize(
        _find_candidate_keys(flat_claims, credit_index, max_days)
    )

    results = materialize(
        claims.join(candidate_keys, "claim", "left_semi").join(
            _search(flat_claims, candidate_keys, credit_index), "claim", "left"
        )
    )
    # Joining on amount is safe: a unique solution must use every candidate credit with one of its amounts.
    allocations = materialize(
        results.filter("solutions = 1")
        .selectExpr(*_GROUP_KEYS, "claimants", "explode(amounts) AS amount_minor")
        .join(candidate_keys.select("claim", "clue"), "claim")
        .filter("clue.rank <= rank")
        .join(credit_index, ["clue", "amount_minor"])
        .select(*_GROUP_KEYS, "claimants", "bank_transaction_id")
    )
    unmatched_reason = first_matching_label(
        NO_POSITIVE_NET="(net_payout_minor > 0) IS NOT TRUE",
        NO_CREDIT="claim IS NULL",
        NO_COMBINATION="solutions IS NULL",
        SEVERAL_COMBINATIONS="solutions > 1",
        CONTESTED_CREDIT="is_contested",
    )
    outcomes = lookup_join(
        payouts,
        results.join(_find_conflicting_claims(allocations), "claim", "left"),
        "terms",
    ).select(
        "settlement_id",
        "net_payout_minor",
        *named_columns(
            doubt=unmatched_reason,
            outcome=first_matching_label(
                "AMBIGUOUS",
                MATCHED="doubt IS NULL",
                UNEXPLAINED="startswith(doubt, 'NO_')",
            ),
            reason=f"coalesce(doubt, {case_when('rank', {rank: literal(name) for rank, name in _EVIDENCE_BY_RANK.items()})})",
            chance_of_coincidence="chance",
        ),
    )
    matched_credits = allocations.join(credits, "bank_transaction_id").selectExpr(
        "claim AS settlement_id",
        "'MATCHED' AS outcome",
        "bank_transaction_id",
        "booking_date",
        "amount_minor",
    )
    return outcomes.join(matched_credits, ["settlement_id", "outcome"], "left").select(
        "settlement_id",
        "outcome",
        "reason",
        *matched_credits.columns[2:],
        "net_payout_minor",
        "chance_of_coincidence",
    )
