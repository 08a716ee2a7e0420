"""Per-capture reconciliation status and the daily KPIs derived from it."""

from pyspark.sql import DataFrame

from tieout.functions.aggregates import total, whole_total
from tieout.functions.dates import month_start
from tieout.functions.money import safe_divide
from tieout.functions.sql import (
    case_when,
    first_matching_label,
    literal,
    named_columns,
    inline_rows,
)
from tieout.operators.joins import lookup_join, join_summary, append_null_row
from tieout.operators.matching.payments import IS_REVERSAL
from tieout.policy import Policy

DAILY_KEY = ("business_date", "product_id", "currency")
CAPTURE_STATUSES = ("RECONCILED", "PENDING", "OPEN_BREAK", "EXCLUDED")
RECONCILIATION_RATE = safe_divide(
    "reconciled_capture_amount_eur", "valued_capture_amount_eur", 6
)

# Maps each per-capture exception count column to its filter condition.
_LINK_COUNTS = {
    "linked_exception_count": "true",
    "pending_exception_count": "exception_status = 'PENDING'",
    "open_break_exception_count": "exception_status = 'OPEN_BREAK'",
    "resolved_exception_count": "exception_status = 'RESOLVED'",
    "excluded_exception_count": "exception_status = 'EXCLUDED'",
    "critical_exception_count": "severity = 'CRITICAL'",
}


def with_capture_id(exceptions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the event-level exceptions with their associated ``capture_id``.

    This is the event's own ID, or the parent ID for a refund or chargeback. It may not refer to an actual capture.
    """
    parents = events.filter(IS_REVERSAL).selectExpr(
        "financial_event_id", "original_capture_id"
    )
    event_exceptions = exceptions.filter(
        "entity_type IN ('CAPTURE', 'FINANCIAL_EVENT')"
    )
    return lookup_join(
        event_exceptions, parents, "entity_id", "financial_event_id"
    ).selectExpr(
        "* EXCEPT (original_capture_id)",
        "coalesce(original_capture_id, entity_id) AS capture_id",
    )


def link_captures_to_exceptions(
    captures: DataFrame, exceptions: DataFrame, events: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per capture and linked exception, the detail behind :func:`with_capture_status`.

    A payout or invoice has only a few exception codes, so the output size is linear in captures and exceptions.
    ``extra_columns`` lists additional capture columns to include.
    """
    detail_columns = [
        "exception_id",
        "exception_code",
        "exception_status",
        "severity",
        "entity_type",
        "entity_id",
    ]
    event_exceptions = with_capture_id(exceptions, events).selectExpr(
        "'EVENT' AS route", "capture_id AS via", *detail_columns
    )
    parent_exceptions = exceptions.filter(
        "entity_type IN ('INVOICE', 'SETTLEMENT')"
    ).selectExpr("entity_type AS route", "entity_id AS via", *detail_columns)
    join_keys_expr = inline_rows(
        {"route": "'EVENT'", "via": "capture_id"},
        {"route": "'INVOICE'", "via": "invoice_id"},
        {"route": "'SETTLEMENT'", "via": "settlement_id"},
    )
    return (
        captures.selectExpr("capture_id", *extra_columns, join_keys_expr)
        .join(event_exceptions.union(parent_exceptions), ["route", "via"])
        .selectExpr("capture_id", *detail_columns, *extra_columns)
    )


def with_capture_status(
    captures: DataFrame, key: str, exceptions: DataFrame, events: DataFrame
) -> DataFrame:
    """Add linked exception counts and the resulting reconciliation status to each capture.

    An exception links to a capture through the event or its reversals, through its payout, or through its
    invoice. These routes are mutually exclusive, so each is aggregated separately and the counts are summed.
    This avoids fanning out a payout's exceptions across all of its captures.
    """

    def count_exceptions(df: DataFrame, group_key: str, route: str) -> DataFrame:
        return df.groupBy(group_key).agg(
            *named_columns(
                **{
                    f"_{route}_{name}": f"count_if({condition})"
                    for name, condition in _LINK_COUNTS.items()
                }
            )
        )

    event_counts = count_exceptions(
        with_capture_id(exceptions, events), "capture_id", "event"
    )
    payout_counts = count_exceptions(
        exceptions.filter("entity_type = 'SETTLEMENT'"), "entity_id", "payout"
    )
    invoice_counts = count_exceptions(
        exceptions.filter("entity_type = 'INVOICE'"), "entity_id", "invoice"
    )
    joined = join_summary(captures, event_counts, key, "capture_id")
    joined = lookup_join(joined, payout_counts, "settlement_id", "entity_id")
    joined = lookup_join(joined, invoice_counts, "invoice_id", "entity_id")
    return joined.select(
        "*",
        *named_columns(
            **{
                name: " + ".join(
                    f"coalesce(_{route}_{name}, 0)"
                    for route in ("event", "payout", "invoice")
                )
                for name in _LINK_COUNTS
            },
            capture_reconciliation_status=first_matching_label(
                EXCLUDED="excluded_exception_count > 0",
                OPEN_BREAK="open_break_exception_count > 0",
                PENDING="pending_exception_count > 0",
                otherwise="RECONCILED",
            ),
        ),
    )


def invoice_daily(invoices: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate staged invoices into daily metrics. Requires the ``capture_count`` column."""
    return (
        invoices.filter(f"invoice_date <= {literal(policy.as_of)}")
        .withColumnRenamed("invoice_date", "business_date")
        .groupBy(*DAILY_KEY)
        .agg(
            *named_columns(
                invoice_count="count(*)",
                paid_invoice_count="count_if(invoice_status = 'PAID')",
                uncollectible_invoice_count="count_if(invoice_status = 'UNCOLLECTIBLE')",
                invoice_with_capture_count="count_if(capture_count > 0)",
                invoice_total_amount=total("total_amount"),
            )
        )
    )


def payment_daily(captures: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate captures with their status into daily metrics. Reversals are attributed to the capture date."""
    conditions = {
        status.lower(): f"capture_reconciliation_status = '{status}'"
        for status in CAPTURE_STATUSES
    }
    return (
        captures.filter(f"capture_date <= {literal(policy.as_of)}")
        .withColumnsRenamed(
            {"capture_date": "business_date", "capture_currency": "currency"}
        )
        .groupBy(*DAILY_KEY)
        .agg(
            *named_columns(
                capture_count="count(*)",
                capture_amount=total("capture_amount"),
                valued_capture_amount_eur=total("capture_amount_eur"),
                unvalued_capture_count="count_if(capture_amount_eur IS NULL)",
                refund_amount=total("refund_amount"),
                valued_refund_amount_eur=total("refund_amount_eur"),
                chargeback_amount=total("chargeback_amount"),
                valued_chargeback_amount_eur=total("chargeback_amount_eur"),
                net_payment_amount=total("net_capture_amount"),
                valued_net_payment_amount_eur=total("net_capture_amount_eur"),
                **{
                    f"{name}_capture_count": f"count_if({condition})"
                    for name, condition in conditions.items()
                },
                **{
                    f"{name}_capture_amount_eur": total("capture_amount_eur", condition)
                    for name, condition in conditions.items()
                },
            )
        )
        .selectExpr("*", f"{RECONCILIATION_RATE} AS amount_reconciliation_rate")
    )


def exception_daily(exceptions: DataFrame) -> DataFrame:
    """Aggregate daily exception counts and exposure. An entity is counted once per exception code."""
    return exceptions.groupBy(*DAILY_KEY).agg(
        *named_columns(
            exception_count="count(*)",
            **{
                f"{status.lower()}_exception_count": f"count_if(exception_status = '{status}')"
                for status in ("PENDING", "OPEN_BREAK", "RESOLVED")
            },
            **{
                f"{severity.lower()}_exception_count": f"count_if(severity = '{severity}')"
                for severity in ("CRITICAL", "WARNING", "INFO")
            },
            gross_exception_amount_eur=total("exception_amount_eur"),
            open_break_exception_amount_eur=total(
                "exception_amount_eur", "exception_status = 'OPEN_BREAK'"
            ),
            pending_exception_amount_eur=total(
                "exception_amount_eur", "exception_status = 'PENDING'"
            ),
        )
    )


def combine_daily(
    invoices: DataFrame, payments: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Combine the three daily tables into one zero-filled wide table, using union and aggregate instead of joins.

    Amounts in an unknown currency cannot be reported, so rows with a null currency are kept with zeroed measures.
    """
    unioned = invoices.unionByName(
        payments.drop("amount_reconciliation_rate"), allowMissingColumns=True
    )
    unioned = unioned.unionByName(exceptions, allowMissingColumns=True)
    measures = {
        name: (whole_total if dtype == "bigint" else total)(
            name, "currency IS NOT NULL"
        )
        for name, dtype in unioned.dtypes
        if name not in DAILY_KEY
    }
    return (
        unioned.groupBy(*DAILY_KEY)
        .agg(*named_columns(**measures))
        .selectExpr("*", f"{RECONCILIATION_RATE} AS amount_reconciliation_rate")
    )


# Aggregate expressions for the summary KPIs, valid for any grouping of daily rows.
_KPI_AGGREGATES = {
    "daily_row_count": "count(business_date)",
    "below_full_rate_count": "count_if(amount_reconciliation_rate < 1)",
    "capture_count": whole_total("capture_count"),
    "unvalued_capture_count": whole_total("unvalued_capture_count"),
    "exception_count": whole_total("exception_count"),
    "valued_capture_amount_eur": total("valued_capture_amount_eur"),
    "reconciled_capture_amount_eur": total("reconciled_capture_amount_eur"),
}


def kpi_totals(daily: DataFrame) -> DataFrame:
    """Aggregate the daily table into a single row of summary KPIs."""
    return daily.agg(*named_columns(**_KPI_AGGREGATES))


def kpi_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate summary KPIs by month and product family, by each dimension alone, and overall.

    Each group's reconciliation rate is computed from its sums, not by averaging daily rates.
    """
    levels = {0: "'MONTH_FAMILY'", 1: "'MONTH'", 2: "'FAMILY'", 3: "'TOTAL'"}
    return (
        append_null_row(daily)
        .selectExpr("*", f"{month_start('business_date')} AS month_start")
        .cube("month_start", "product_family")
        .agg(
            *named_columns(
                rollup_level=case_when("grouping_id()", levels), **_KPI_AGGREGATES
            )
        )
        .filter("daily_row_count > 0 OR rollup_level = 'TOTAL'")
        .selectExpr(
            "rollup_level",
            "month_start",
            "product_family",
            *_KPI_AGGREGATES,
            f"{RECONCILIATION_RATE} AS amount_reconciliation_rate",
        )
    )
