"""Match invoices, payment attempts, captures and their reversals (refunds and chargebacks)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.aggregates import value_if, strict_sum, total
from tieout.functions.money import to_money, zero_if_null
from tieout.functions.sql import named_columns
from tieout.operators.joins import (
    broadcast_if_small,
    lookup_join,
    find_orphans,
    join_summary,
)

IS_CAPTURE = "event_type = 'CAPTURE'"
IS_REFUND = "event_type = 'REFUND'"
IS_CHARGEBACK = "event_type = 'CHARGEBACK'"
IS_REVERSAL = "event_type IN ('REFUND', 'CHARGEBACK')"

_CAPTURE_COLUMN_RENAMES = {
    "financial_event_id": "capture_id",
    "event_at": "capture_at",
    "event_date": "capture_date",
    "event_amount": "capture_amount",
    "event_amount_eur": "capture_amount_eur",
}


def captures_of(events: DataFrame) -> DataFrame:
    """Filter ``events`` to captures and rename the ID, time and amount columns to ``capture_*``."""
    return events.filter(IS_CAPTURE).withColumnsRenamed(_CAPTURE_COLUMN_RENAMES)


def captures_to_events(captures: DataFrame) -> DataFrame:
    """Restore the event column names changed by :func:`captures_of`."""
    renames = {
        capture_name: event_name
        for event_name, capture_name in _CAPTURE_COLUMN_RENAMES.items()
    }
    return captures.withColumnsRenamed(renames).withColumn(
        "event_type", F.lit("CAPTURE")
    )


def with_reversals(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add refund and chargeback totals from ``events``, and the resulting net amounts, to EUR-valued events.

    Each reversal uses the FX rate for its own event date. An EUR total is null if any of its amounts is null.
    """
    reversals = (
        events.filter(IS_REVERSAL)
        .groupBy("original_capture_id")
        .agg(
            *named_columns(
                _refunds=f"count_if({IS_REFUND})",
                _refunded=total("event_amount", IS_REFUND),
                _refunded_eur=total("event_amount_eur", IS_REFUND),
                _has_unvalued_refund=f"bool_or({IS_REFUND} AND event_amount_eur IS NULL)",
                _chargebacks=f"count_if({IS_CHARGEBACK})",
                _charged_back=total("event_amount", IS_CHARGEBACK),
                _charged_back_eur=total("event_amount_eur", IS_CHARGEBACK),
                _has_unvalued_chargeback=f"bool_or({IS_CHARGEBACK} AND event_amount_eur IS NULL)",
                first_post_capture_event_at="min(event_at)",
                last_post_capture_event_at="max(event_at)",
            )
        )
    )
    return join_summary(
        rows, reversals, "financial_event_id", "original_capture_id"
    ).select(
        "*",
        *named_columns(
            refund_event_count="coalesce(_refunds, 0)",
            refund_amount=zero_if_null("_refunded"),
            refund_amount_eur=f"IF(_has_unvalued_refund, NULL, {zero_if_null('_refunded_eur')})",
            chargeback_event_count="coalesce(_chargebacks, 0)",
            chargeback_amount=zero_if_null("_charged_back"),
            chargeback_amount_eur=f"IF(_has_unvalued_chargeback, NULL, {zero_if_null('_charged_back_eur')})",
            post_capture_event_count="refund_event_count + chargeback_event_count",
            post_capture_signed_amount=to_money("-refund_amount - chargeback_amount"),
            net_capture_amount=to_money(
                "event_amount - refund_amount - chargeback_amount"
            ),
            net_capture_amount_eur=to_money(
                "event_amount_eur - refund_amount_eur - chargeback_amount_eur"
            ),
            has_refund="refund_event_count > 0",
            has_chargeback="chargeback_event_count > 0",
        ),
    )


def find_orphan_refunds(events: DataFrame) -> DataFrame:
    """Return the IDs of refunds whose parent is not a capture in ``events``.

    Only refunds are shuffled by parent ID, as events with a null parent would all land in one skewed partition.
    """
    refunds = events.filter(IS_REFUND).selectExpr(
        "financial_event_id", "original_capture_id"
    )
    orphans = find_orphans(
        refunds, events.filter(IS_CAPTURE), "original_capture_id", "financial_event_id"
    )
    return orphans.select("financial_event_id")


def with_orphan_flag(rows: DataFrame, orphans: DataFrame) -> DataFrame:
    """Add ``is_orphan_refund``, true for events in ``orphans``, the output of :func:`find_orphan_refunds`."""
    return join_summary(
        rows,
        orphans.selectExpr("financial_event_id", "true AS is_orphan_refund"),
        "financial_event_id",
    )


def with_refund_validity(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_orphan_refund``, true for a refund whose parent is not a capture in ``events``."""
    return with_orphan_flag(rows, find_orphan_refunds(events))


def with_attempts(invoices: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add payment attempt counts and the first and last attempt timestamps to each invoice."""
    is_successful = "status = 'SUCCEEDED'"
    attempt_summary = attempts.groupBy("invoice_id").agg(
        *named_columns(
            _attempts="count(*)",
            _succeeded=f"count_if({is_successful})",
            _declined="count_if(status = 'DECLINED')",
            _cancelled="count_if(status = 'CANCELLED')",
            first_attempt_at="min(attempted_at)",
            last_attempt_at="max(attempted_at)",
            first_successful_attempt_at=f"min({value_if('attempted_at', is_successful)})",
            last_successful_attempt_at=f"max({value_if('attempted_at', is_successful)})",
        )
    )
    return join_summary(invoices, attempt_summary, "invoice_id").select(
        "*",
        *named_columns(
            payment_attempt_count="coalesce(_attempts, 0)",
            successful_attempt_count="coalesce(_succeeded, 0)",
            declined_attempt_count="coalesce(_declined, 0)",
            cancelled_attempt_count="coalesce(_cancelled, 0)",
        ),
    )


def with_captures(invoices: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Add capture and reversal totals to each invoice, joining on the capture's own ``invoice_id``.

    For invoices with no capture, amounts in the invoice currency are zero and EUR amounts are null.
    """
    payment_summary = lifecycles.groupBy("invoice_id").agg(
        *named_columns(
            _captures="count(*)",
            _captured=total("capture_amount"),
            _refunds="sum(refund_event_count)",
            _refunded=total("refund_amount"),
            _chargebacks="sum(chargeback_event_count)",
            _charged_back=total("chargeback_amount"),
            _kept=total("net_capture_amount"),
            first_capture_at="min(capture_at)",
            last_capture_at="max(capture_at)",
            capture_amount_eur=strict_sum("capture_amount_eur"),
            refund_amount_eur=strict_sum("refund_amount_eur"),
            chargeback_amount_eur=strict_sum("chargeback_amount_eur"),
            net_payment_amount_eur=strict_sum("net_capture_amount_eur"),
        )
    )
    return join_summary(invoices, payment_summary, "invoice_id").select(
        "*",
        *named_columns(
            capture_count="coalesce(_captures, 0)",
            capture_amount=zero_if_null("_captured"),
            refund_event_count="coalesce(_refunds, 0)",
            refund_amount=zero_if_null("_refunded"),
            chargeback_event_count="coalesce(_chargebacks, 0)",
            chargeback_amount=zero_if_null("_charged_back"),
            net_payment_amount=zero_if_null("_kept"),
            has_capture="capture_count > 0",
            has_refund="refund_event_count > 0",
            has_chargeback="chargeback_event_count > 0",
        ),
    )


def with_capture_count(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Add only ``capture_count``, for callers that need no amounts and therefore no FX rates."""
    counts = (
        events.filter(IS_CAPTURE)
        .groupBy("invoice_id")
        .agg(*named_columns(_captures="count(*)"))
    )
    return join_summary(invoices, counts, "invoice_id").selectExpr(
        "*", "coalesce(_captures, 0) AS capture_count"
    )


def with_invoice(events: DataFrame, invoices: DataFrame, *carried: str) -> DataFrame:
    """Join each event to its staged invoice and compare currency and amount with no tolerance.

    ``carried`` lists additional expressions to select from ``invoices``. The comparison columns are null when
    no invoice matches.
    """
    invoice_lookup = invoices.selectExpr(
        "invoice_id",
        "subscription_id",
        "customer_id",
        "product_id",
        "invoice_date",
        "due_date",
        "invoice_status",
        "currency AS invoice_currency",
        "total_amount AS invoice_total_amount",
        *carried,
    )
    return lookup_join(events, invoice_lookup, "invoice_id").select(
        "*",
        *named_columns(
            capture_currency_matches_invoice="currency = invoice_currency",
            capture_minus_invoice_amount=value_if(
                to_money("event_amount - invoice_total_amount"),
                "currency = invoice_currency",
            ),
            capture_amount_matches_invoice=(
                "IF(currency != invoice_currency, false, event_amount = invoice_total_amount)"
            ),
        ),
    )


def with_product(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Look up the product name and family by ``product_id`` and flag whether the product is in the catalog."""
    catalog = products.selectExpr(
        "product_id", "product_name", "product_family", "true AS _is_listed"
    )
    return lookup_join(rows, broadcast_if_small(catalog), "product_id").selectExpr(
        "* EXCEPT (_is_listed)", "_is_listed IS NOT NULL AS is_product_mapped"
    )
