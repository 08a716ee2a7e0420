"""Match events to the payouts that settle them, and payouts to their items and bank receipts."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import unique_value_or_null, single_match_or_null
from tieout.functions.money import from_minor_units, to_money, variance_ratio
from tieout.functions.sql import named_columns
from tieout.operators.joins import lookup_join, join_summary

# Only bank statement lines matching this condition qualify as payout receipts.
IS_RECEIPT = "(status = 'BOOKED' AND direction = 'CREDIT' AND currency = 'EUR')"

HEADER_DIFF_COLUMNS = (
    "gross_header_minus_items_amount",
    "fee_header_minus_items_amount",
    "net_header_minus_items_amount",
)


def summarize_items(items: DataFrame) -> DataFrame:
    """Aggregate payout items per event. ``settlement_id`` and ``psp_fx_rate`` are null if their values conflict."""
    return items.groupBy("financial_event_id").agg(
        *named_columns(
            _items="count(*)",
            _settlements="count(DISTINCT settlement_id)",
            _names_settlement="min(settlement_id) IS NOT NULL",
            settlement_id=unique_value_or_null("settlement_id"),
            psp_fx_rate=unique_value_or_null("psp_fx_rate"),
            settlement_transaction_amount=from_minor_units(
                "sum(transaction_amount_minor)"
            ),
            settlement_gross_eur_amount=from_minor_units(
                "sum(settlement_gross_eur_minor)"
            ),
            settlement_fee_eur_amount=from_minor_units("sum(fee_eur_minor)"),
            settlement_net_eur_amount=from_minor_units("sum(settlement_net_eur_minor)"),
        )
    )


def with_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Add payout item counts and totals to each event."""
    return with_item_summary(events, summarize_items(items))


def with_item_summary(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Join events to the output of :func:`summarize_items`.

    ``has_settlement`` lets callers skip the exact ``settlement_count``, which needs a second shuffle of the items.
    """
    return join_summary(events, summary, "financial_event_id").select(
        "*",
        *named_columns(
            settlement_item_count="coalesce(_items, 0)",
            settlement_count="coalesce(_settlements, 0)",
            has_settlement="coalesce(_names_settlement, false)",
        ),
    )


def with_rate_variance(events: DataFrame) -> DataFrame:
    """Add the variance ratio of provider to reference FX rate. Requires EUR-valued events with item summaries."""
    return events.select(
        "*",
        *named_columns(
            psp_fx_rate_variance_ratio=variance_ratio(
                "psp_fx_rate", "reference_fx_rate"
            )
        ),
    )


def with_payout(events: DataFrame, settlements: DataFrame) -> DataFrame:
    """Add the staged payout header and the settlement delay in days. Requires events with item summaries."""
    headers = settlements.selectExpr(
        "settlement_id", "settlement_date", "settlement_status", "bank_reference"
    )
    return lookup_join(events, headers, "settlement_id").selectExpr(
        "*", "datediff(settlement_date, event_date) AS settlement_delay_days"
    )


def with_item_totals(settlements: DataFrame, items: DataFrame) -> DataFrame:
    """Add each staged payout's item totals and their differences from the header amounts."""
    totals = items.groupBy("settlement_id").agg(
        *named_columns(
            _items="count(*)",
            _events="count(DISTINCT financial_event_id)",
            _gross="sum(settlement_gross_eur_minor)",
            _fee="sum(fee_eur_minor)",
            _net="sum(settlement_net_eur_minor)",
        )
    )
    return join_summary(settlements, totals, "settlement_id").select(
        "*",
        *named_columns(
            settlement_item_count="coalesce(_items, 0)",
            settled_financial_event_count="coalesce(_events, 0)",
            item_gross_eur_amount=from_minor_units("coalesce(_gross, 0)"),
            item_fee_eur_amount=from_minor_units("coalesce(_fee, 0)"),
            item_net_eur_amount=from_minor_units("coalesce(_net, 0)"),
            gross_header_minus_items_amount=to_money(
                "gross_amount - item_gross_eur_amount"
            ),
            fee_header_minus_items_amount=to_money("fee_amount - item_fee_eur_amount"),
            net_header_minus_items_amount=to_money(
                "net_payout_amount - item_net_eur_amount"
            ),
        ),
    )


def with_receipt(settlements: DataFrame, statement: DataFrame) -> DataFrame:
    """Match staged payouts to bank statement lines by exact payment reference.

    Receipt details are populated only when exactly one matching line is an eligible receipt.
    """
    statement_summary = statement.groupBy("payment_reference").agg(
        *named_columns(
            _lines="count(*)",
            _receipts=f"count_if({IS_RECEIPT})",
            bank_transaction_id=single_match_or_null("bank_transaction_id", IS_RECEIPT),
            bank_booking_date=single_match_or_null("booking_date", IS_RECEIPT),
            bank_value_date=single_match_or_null("value_date", IS_RECEIPT),
            bank_amount=from_minor_units(
                single_match_or_null("amount_minor", IS_RECEIPT)
            ),
        )
    )
    return lookup_join(
        settlements, statement_summary, "bank_reference", "payment_reference"
    ).select(
        "*",
        *named_columns(
            bank_reference_match_count="coalesce(_lines, 0)",
            eligible_bank_receipt_count="coalesce(_receipts, 0)",
            bank_delay_days="datediff(bank_booking_date, settlement_date)",
            bank_minus_settlement_amount=to_money("bank_amount - net_payout_amount"),
        ),
    )
