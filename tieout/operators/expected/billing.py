"""Compute the expected billing dates and invoice amounts for subscriptions."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tieout.functions.dates import (
    month_number,
    add_months_iteratively,
    utc_date,
    within,
)
from tieout.functions.money import scale_minor_units
from tieout.functions.sql import case_when, first_matching_label, literal, named_columns
from tieout.operators.joins import broadcast_if_small, lookup_join
from tieout.policy import Period

_SKIP_REASON = first_matching_label(
    NO_START="started_at IS NULL",
    UNKNOWN_PRODUCT="is_listed IS NULL",
    UNKNOWN_INTERVAL="months_per_step IS NULL",
)


def _with_plan(subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    plans = products.selectExpr(
        "product_id",
        "list_price_minor",
        "currency",
        "true AS is_listed",
        case_when("billing_interval", {"MONTH": "1", "YEAR": "12"})
        + " AS months_per_step",
    )
    return lookup_join(subscriptions, broadcast_if_small(plans), "product_id")


def find_unschedulable_subscriptions(
    subscriptions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return subscriptions whose billing dates cannot be determined, with the reason."""
    reasons = _with_plan(subscriptions, products).selectExpr(
        "subscription_id", "product_id", f"{_SKIP_REASON} AS reason"
    )
    return reasons.filter("reason IS NOT NULL")


def build_billing_schedule(
    subscriptions: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return one row per subscription and billing date in the period, with the plan's price.

    Only billing cycles in the period's months are generated, regardless of the subscription's age. A billing
    date that falls on the cancellation date is included.
    """

    def cycles_until(date_expr: str) -> str:
        return f"({month_number(date_expr)} - {month_number('started_on')}) / months_per_step"

    return (
        _with_plan(subscriptions, products)
        .filter(f"{_SKIP_REASON} IS NULL")
        .select(
            "*",
            *named_columns(
                started_on=utc_date("started_at"),
                first_step=f"CAST(greatest(0, ceil({cycles_until(literal(period.start))})) AS INT)",
                last_step=f"CAST(floor({cycles_until(literal(period.end))}) AS INT)",
            ),
        )
        .selectExpr(
            "*",
            "explode(IF(first_step <= last_step, sequence(first_step, last_step), NULL)) AS period_no",
        )
        .selectExpr(
            "*",
            f"{add_months_iteratively('started_on', 'months_per_step', 'period_no')} AS invoice_date",
        )
        .filter(within("invoice_date", period))
        .filter(f"cancelled_at IS NULL OR invoice_date <= {utc_date('cancelled_at')}")
        .selectExpr(
            "subscription_id",
            "invoice_date",
            "period_no",
            "customer_id",
            "product_id",
            "currency",
            "list_price_minor",
        )
    )


def price_invoices(schedule: DataFrame, tax_rate: Decimal) -> DataFrame:
    """Build an open invoice, due on its invoice date, for each schedule row that has a price."""
    if tax_rate < 0:
        raise ValueError(f"tax_rate must not be negative, got {tax_rate}")
    return schedule.filter("list_price_minor IS NOT NULL").selectExpr(
        "concat('INV-', subscription_id, '-', invoice_date) AS invoice_id",
        "subscription_id",
        "customer_id",
        "product_id",
        "invoice_date",
        "invoice_date AS due_date",
        "currency",
        "list_price_minor AS subtotal_minor",
        f"{scale_minor_units('list_price_minor', literal(tax_rate))} AS tax_minor",
        "subtotal_minor + tax_minor AS total_minor",
        "'OPEN' AS invoice_status",
    )


def find_billing_discrepancies(
    schedule: DataFrame, invoices: DataFrame, period: Period
) -> DataFrame:
    """Return a finding for each subscription and date where the issued invoices differ from the schedule."""
    join_keys = ["subscription_id", "invoice_date"]
    billed_totals = (
        invoices.filter(
            f"subscription_id IS NOT NULL AND {within('invoice_date', period)}"
        )
        .groupBy(*join_keys)
        .agg(
            *named_columns(
                invoices="count(*)",
                billed_minor="sum(subtotal_minor)",
                billed_currency="min(currency)",
            )
        )
    )
    finding_expr = first_matching_label(
        NOT_BILLED="invoices IS NULL",
        NOT_SCHEDULED="period_no IS NULL",
        BILLED_TWICE="invoices > 1",
        WRONG_PRICE="NOT (billed_minor <=> list_price_minor AND billed_currency <=> currency)",
    )
    return (
        schedule.join(billed_totals, join_keys, "full")
        .selectExpr(
            *join_keys,
            f"{finding_expr} AS finding",
            "coalesce(invoices, 0) AS invoice_count",
            "billed_minor",
            "list_price_minor AS expected_minor",
        )
        .filter("finding IS NOT NULL")
    )
