"""Explain the balance of the provider clearing account.

An event is posted to the account at its reference value and cleared by its payout at the provider's value.
Any remaining balance is money in transit or a discrepancy between two systems, attributed to a single entity.
"""

from datetime import date

from pyspark.sql import DataFrame

from tieout.functions.aggregates import total
from tieout.functions.money import from_minor_units, to_money
from tieout.functions.sql import (
    first_matching_label,
    literal,
    named_columns,
    inline_rows,
)
from tieout.operators.joins import lookup_join, find_orphans, union_all
from tieout.sources.tables import Sources

_POSTED_AMOUNT = from_minor_units(
    "CAST(coalesce(debit_eur_minor, 0) AS DECIMAL(20,0)) - coalesce(credit_eur_minor, 0)"
)
_ITEM_GROSS = from_minor_units("settlement_gross_eur_minor")


def _entity_struct(entity_type_expr: str, key_col: str) -> str:
    return f"IF({key_col} IS NULL, NULL, named_struct('kind', {entity_type_expr}, 'id', {key_col})) AS entity"


def clearing_lines(journal_lines: DataFrame, as_of: date) -> DataFrame:
    """Return clearing account lines posted on or before ``as_of``, with debit minus credit as ``posted``."""
    is_posted_to_clearing = f"journal_status = 'POSTED' AND account_code = '1200' AND posting_date <= {literal(as_of)}"
    entity_key = _entity_struct("source_reference_type", "source_reference")
    return journal_lines.filter(is_posted_to_clearing).selectExpr(
        "journal_line_id", entity_key, f"{_POSTED_AMOUNT} AS posted"
    )


def explain_balance(
    valued_events: DataFrame, sources: Sources, as_of: date
) -> DataFrame:
    """Break down the clearing balance into non-zero amounts by ``cause`` and ``entity_id``.

    - An event is ``IN_TRANSIT`` until it is included in a payout dated on or before ``as_of``. After that, any
      difference from its items is a ``VALUATION_GAP``. Any difference from the ledger is an ``EVENT_POSTING_GAP``,
      whether or not the event is settled.
    - For a payout, a difference between its items and its gross is a ``HEADER_GAP``, and a difference from the
      ledger is a ``PAYOUT_POSTING_GAP``.
    - An ``UNMATCHED_ITEM`` or ``UNMATCHED_POSTING`` has no matching event or payout dated on or before ``as_of``.

    Null amounts are treated as zero, and rows with a null date are excluded.
    """
    event_key = _entity_struct("'FINANCIAL_EVENT'", "financial_event_id")
    payout_key = _entity_struct("'SETTLEMENT'", "settlement_id")
    events = valued_events.filter(f"event_date <= {literal(as_of)}")
    payouts = sources["settlements"].filter(f"settlement_date <= {literal(as_of)}")
    in_scope_entities = events.selectExpr(
        event_key, "signed_event_amount_eur AS value", "true AS is_taken"
    ).union(
        payouts.selectExpr(payout_key, from_minor_units("gross_amount_minor"), "true")
    )
    settlement_ids = payouts.select("settlement_id").distinct()
    items = lookup_join(
        sources["settlement_items"], settlement_ids, "settlement_id", how="left_semi"
    )
    lines = clearing_lines(sources["journal_lines"], as_of)

    paid_amount_dfs = (
        items.selectExpr(entity_key, f"coalesce({_ITEM_GROSS}, 0) AS paid")
        for entity_key in (event_key, payout_key)
    )
    is_event = "entity.kind = 'FINANCIAL_EVENT'"
    differences_expr = inline_rows(
        {
            "cause": first_matching_label(
                "IN_TRANSIT", HEADER_GAP=f"NOT {is_event}", VALUATION_GAP="is_paid"
            ),
            "amount_eur": to_money(f"IF({is_event}, value - paid, paid - value)"),
        },
        {
            "cause": f"IF({is_event}, 'EVENT_POSTING_GAP', 'PAYOUT_POSTING_GAP')",
            "amount_eur": to_money(f"IF({is_event}, posted - value, posted + value)"),
        },
    )
    entity_differences = (
        union_all([in_scope_entities, *paid_amount_dfs, lines], fill_missing=True)
        .filter("entity IS NOT NULL OR is_taken")
        .groupBy("entity")
        .agg(
            *named_columns(is_taken="max(is_taken)", is_paid="count(paid) > 0"),
            *named_columns(
                value=total("value"), paid=total("paid"), posted=total("posted")
            ),
        )
        .filter("is_taken")
        .selectExpr("entity.id AS entity_id", differences_expr)
    )
    entity_references = items.selectExpr(
        "'UNMATCHED_ITEM' AS cause",
        "settlement_item_id AS entity_id",
        event_key,
        f"-{_ITEM_GROSS} AS amount_eur",
    ).union(
        lines.selectExpr("'UNMATCHED_POSTING'", "journal_line_id", "entity", "posted")
    )
    unmatched_groups = find_orphans(
        entity_references, in_scope_entities, "entity", "entity"
    ).groupBy("cause", "entity_id")
    return (
        unmatched_groups.agg(*named_columns(amount_eur=total("amount_eur")))
        .unionByName(entity_differences)
        .filter("amount_eur != 0")
    )
