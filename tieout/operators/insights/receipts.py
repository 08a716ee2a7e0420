"""Find candidate receipts for paid payouts that have no bank credit with an exact reference match."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if, whole_total
from tieout.functions.sql import case_when, named_columns
from tieout.operators.joins import lookup_join, find_orphans
from tieout.operators.matching.payouts import IS_RECEIPT


def _normalize_reference(reference: str) -> str:
    """Build SQL that strips non-alphanumeric characters from a reference and uppercases it; null if empty."""
    return f"nullif(upper(regexp_replace({reference}, '[^A-Za-z0-9]+', '')), '')"


def reference_words(reference: str) -> str:
    """Build SQL that splits a reference into uppercase alphanumeric tokens."""
    return f"transform(regexp_extract_all({reference}, '[A-Za-z0-9]+', 0), word -> upper(word))"


def find_unmatched_payouts(settlements: DataFrame, statement: DataFrame) -> DataFrame:
    """Return the paid payouts whose reference matches no receipt."""
    receipt_refs = statement.filter(IS_RECEIPT).select("payment_reference").distinct()
    return find_orphans(
        settlements.filter("status = 'PAID'"),
        receipt_refs,
        "bank_reference",
        "payment_reference",
    ).select(
        "settlement_id",
        "settlement_date",
        "net_payout_minor",
        *named_columns(
            reference=_normalize_reference("bank_reference"),
            reference_words=f"size({reference_words('bank_reference')})",
        ),
    )


def find_unmatched_credits(settlements: DataFrame, statement: DataFrame) -> DataFrame:
    """Return the receipts whose reference matches no payout.

    Any counterparty with at least one matched receipt is treated as the provider.
    """
    payout_refs = settlements.select("bank_reference").distinct()
    payer = r"nullif(upper(regexp_replace(counterparty, r'[^\p{L}\p{N}]+', '')), '') AS payer"
    receipts = statement.filter(IS_RECEIPT).selectExpr("*", payer)
    matched_receipts = lookup_join(
        receipts, payout_refs, "payment_reference", "bank_reference", "left_semi"
    )
    providers = matched_receipts.selectExpr(
        "payer", "true AS is_from_provider"
    ).distinct()
    return lookup_join(
        find_orphans(receipts, payout_refs, "payment_reference", "bank_reference"),
        providers,
        "payer",
    ).selectExpr(
        "bank_transaction_id",
        "booking_date",
        "amount_minor",
        "payment_reference",
        f"{_normalize_reference('payment_reference')} AS reference",
        "is_from_provider",
    )


def _explode_match_keys(amount: str, days: list[str]) -> str:
    """Build SQL that explodes a row into match keys: reference (kind 0), amount and day (1), and all three (2)."""

    def build_key(kind: int, reference: str | None, day: str | None) -> str:
        required_values = [value for value in (reference, day, day and amount) if value]
        fields = (
            f"'kind', {kind}, 'reference', CAST({reference or 'NULL'} AS STRING), "
            f"'day', CAST({day or 'NULL'} AS DATE), 'amount', CAST({amount if day else 'NULL'} AS BIGINT)"
        )
        return value_if(
            f"named_struct({fields})",
            " AND ".join(f"{value} IS NOT NULL" for value in required_values),
        )

    match_keys = [build_key(0, "reference", None)]
    match_keys += [build_key(1, None, day) for day in days] + [
        build_key(2, "reference", day) for day in days
    ]
    return f"explode(array({', '.join(match_keys)})) AS clue"


def suggest_receipts(
    payouts: DataFrame, credits: DataFrame, max_days: int
) -> DataFrame:
    """Return the number of candidate credits and the best candidate for each unmatched payout.

    Credits are aggregated by match key before the join, so candidate pairs are never generated. A credit that
    matches on both reference and amount would be counted twice, so the combined key (kind 2) is subtracted.
    """
    credits_by_key = (
        credits.selectExpr("*", _explode_match_keys("amount_minor", ["booking_date"]))
        .filter("clue IS NOT NULL")
        .groupBy("clue")
        .agg(
            *named_columns(
                credits="count(*)",
                earliest="min(struct(booking_date IS NULL AS is_undated, booking_date, bank_transaction_id))",
            )
        )
    )
    days = [f"date_add(settlement_date, {delay})" for delay in range(max_days + 1)]
    return (
        lookup_join(
            payouts.selectExpr(
                "settlement_id", _explode_match_keys("net_payout_minor", days)
            ),
            credits_by_key,
            "clue",
        )
        .groupBy("settlement_id")
        .agg(
            *named_columns(
                candidate_count=whole_total("IF(clue.kind = 2, -credits, credits)"),
                best=f"min({value_if('struct(clue.kind, earliest)', 'credits > 0')})",
            )
        )
        .selectExpr(
            "settlement_id",
            "candidate_count",
            "best.earliest.bank_transaction_id",
            case_when("best.kind", {0: "'REFERENCE'", 1: "'AMOUNT_DATE'"})
            + " AS match_kind",
        )
    )
