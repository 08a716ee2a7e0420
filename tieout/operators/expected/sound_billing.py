"""Identify the billing data that triggers no control exceptions."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import value_if, total
from tieout.functions.sql import all_of, named_columns
from tieout.operators.joins import join_summary
from tieout.operators.matching.payments import (
    IS_CAPTURE,
    IS_REFUND,
    IS_REVERSAL,
    with_attempts,
    with_product,
)


def find_clean_invoice_ids(
    invoices: DataFrame, attempts: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the IDs of staged invoices that have a known product and are unambiguously unpaid or paid.

    An unpaid invoice has no events, no successful attempts and is not marked ``PAID``. A paid invoice has exactly
    one capture, equal to its total, and its only other valued ``events`` are that capture's refunds and
    chargebacks. Every event amount must exceed 0 EUR, and total refunds must not exceed the capture.
    """
    parent_capture_id = value_if("original_capture_id", IS_REVERSAL)
    payment_summary = events.groupBy("invoice_id").agg(
        *named_columns(
            _events="count(*)",
            _valued="count_if(event_amount_eur > 0)",
            _captures=f"count_if({IS_CAPTURE})",
            _capture=f"max({value_if('struct(financial_event_id, currency, event_amount)', IS_CAPTURE)})",
            _reversals=f"count({parent_capture_id})",
            _parents=f"array(min({parent_capture_id}), max({parent_capture_id}))",
            _refunded=total("event_amount", IS_REFUND),
        )
    )
    is_unpaid = "_events IS NULL AND successful_attempt_count = 0 AND NOT invoice_status <=> 'PAID'"
    is_paid = all_of(
        [
            "_captures = 1 AND _capture.currency = currency AND _capture.event_amount = total_amount",
            "_events = 1 + _reversals AND _events = _valued AND _refunded <= total_amount",
            "_reversals = 0 OR _parents = array_repeat(_capture.financial_event_id, 2)",
        ]
    )
    enriched_invoices = with_product(
        join_summary(with_attempts(invoices, attempts), payment_summary, "invoice_id"),
        products,
    )
    return (
        enriched_invoices.filter(f"is_product_mapped AND ({is_unpaid} OR {is_paid})")
        .select("invoice_id")
        .distinct()
    )
