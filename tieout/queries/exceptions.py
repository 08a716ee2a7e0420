"""Queries for the individual exception controls, the full exception queue, and exception triage."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.layers import publish_model
from tieout.jobs.refresh import load_and_refresh, move_marts, refresh_queue
from tieout.jobs.waivers import publish_waived
from tieout.operators import controls
from tieout.operators.insights import cases, queue
from tieout.operators.waivers import waiver_table
from tieout.plans.books import Books
from tieout.policy import DEFAULT_POLICY, Policy, Waiver
from tieout.sources.store import TableStore
from tieout.sources.tables import open_sources

ALTERNATIVE_SETTINGS: queue.PolicyGrid = {
    "amount_tolerance": tuple(map(Decimal, ("0", "0.01", "0.05", "1"))),
    "settlement_days": (3, 5, 7, 10),
    "bank_days": (0, 1, 2, 5),
    "fx_ratio": tuple(map(Decimal, ("0.005", "0.01", "0.03", "0.05"))),
}
_DECEMBER = date(2025, 12, 1), date(2025, 12, 31)
STANDING_WAIVERS = (
    Waiver("W1", "SETTLEMENT_TOTAL_MISMATCH", *_DECEMBER),
    Waiver(
        "W2",
        "CAPTURE_AMOUNT_MISMATCH",
        date(2025, 10, 1),
        _DECEMBER[1],
        Decimal("0.01"),
        date(2026, 1, 31),
    ),
    Waiver(
        "W3",
        "CAPTURE_AMOUNT_MISMATCH",
        first_date=_DECEMBER[0],
        max_amount_eur=Decimal("5.00"),
    ),
    Waiver("W4", "UNMAPPED_PRODUCT", expires_on=date(2026, 1, 30)),
)


def control_invoice_captures(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find paid invoices with no capture, and invoices with multiple captures."""
    return Books.open(spark, source_dir, policy).run_control(controls.INVOICE_CAPTURES)


def control_capture_amounts(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find captures whose amount or currency differs from the invoice. No tolerance is applied."""
    return Books.open(spark, source_dir, policy).run_control(controls.CAPTURE_AMOUNTS)


def control_refunds(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find refunds with no matching capture, and captures whose refunds exceed the captured amount."""
    return Books.open(spark, source_dir, policy).run_control(controls.REFUNDS)


def control_settlement_timing(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find unsettled events, aged against the provider's grace period, and events that settled late."""
    return Books.open(spark, source_dir, policy).run_control(controls.SETTLEMENT_TIMING)


def control_settlement_totals(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find payouts whose gross, fee or net amount does not match the sum of their items."""
    return Books.open(spark, source_dir, policy).run_control(controls.SETTLEMENT_TOTALS)


def control_bank_receipts(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find paid payouts with no bank credit, aged against the bank's grace period, and mismatched credits."""
    return Books.open(spark, source_dir, policy).run_control(controls.BANK_RECEIPTS)


def control_event_ledger(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find events whose journal entry is missing, has the wrong amount or is unbalanced."""
    return Books.open(spark, source_dir, policy).run_control(controls.EVENT_LEDGER)


def control_settlement_ledger(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find payouts whose journal entry is missing, has the wrong amounts or is unbalanced."""
    return Books.open(spark, source_dir, policy).run_control(controls.SETTLEMENT_LEDGER)


def control_fx_rates(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find events with no reference FX rate, and events whose provider rate deviates too far from it."""
    return Books.open(spark, source_dir, policy).run_control(controls.FX_RATES)


def control_product_mapping(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find invoices whose product is missing from the product catalog."""
    return Books.open(spark, source_dir, policy).run_control(controls.PRODUCT_MAPPING)


def reconciliation_exceptions(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the exception queue: the exceptions from all controls, with product and lineage columns."""
    return publish_model(
        Books.open(spark, source_dir, policy), "reconciliation_exceptions", output_dir
    )


def exception_summary(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate exception counts and amounts by code, status and severity."""
    exceptions = Books.open(spark, source_dir, policy).raised
    return queue.summarize_exceptions(
        exceptions, "exception_code", "exception_status", "severity"
    )


def top_open_exposures(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    per_code: int = 20,
) -> DataFrame:
    """Return the largest open breaks for each exception code, for triage."""
    return queue.top_exposures(Books.open(spark, source_dir, policy).queue, per_code)


def exception_cases(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group open exceptions on related transactions into cases, so that each case can have a single owner."""
    books = Books.open(spark, source_dir, policy)
    return cases.group_into_cases(
        books.queue, books.linked_captures, books.sources["financial_events"]
    )


def exception_rollforward(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    closing_date: date = date(2026, 2, 10),
) -> DataFrame:
    """Classify exceptions as new, escalated or unchanged between the policy's as-of date and ``closing_date``."""
    if closing_date < policy.as_of:
        raise ValueError(
            f"the closing date {closing_date} is before the as-of date {policy.as_of}"
        )
    return queue.roll_forward(
        Books.open(spark, source_dir, replace(policy, as_of=closing_date)).raised,
        policy,
    )


def policy_sensitivity(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    settings: queue.PolicyGrid = ALTERNATIVE_SETTINGS,
) -> DataFrame:
    """Compute the exception queue size under each alternative tolerance, grace period or FX threshold."""
    exceptions = Books.open(
        spark, source_dir, queue.get_strictest_policy(policy, settings)
    ).raised
    return queue.compute_sensitivity(exceptions, policy, settings)


def refresh_exception_queue(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored queue from landed runs and FX rate files; return opened, closed and changed exceptions."""
    store = TableStore.for_job(spark, output_dir, "queue")
    return load_and_refresh(
        open_sources(spark, source_dir), store, policy, refresh_queue
    )


def apply_exception_waivers(
    spark: SparkSession,
    source_dir: str,
    *,
    waivers: Sequence[Waiver] = STANDING_WAIVERS,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply waivers and publish the results; return each exception's status and the captures it excludes."""
    books = Books.open(spark, source_dir, policy)
    store = TableStore.for_job(spark, output_dir, "waived")
    return publish_waived(books, waiver_table(spark, waivers), store)


def advance_marts(
    spark: SparkSession,
    source_dir: str,
    *,
    opening_date: date = date(2026, 1, 29),
    waivers: Sequence[Waiver] = STANDING_WAIVERS,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the four marts from ``opening_date`` to the as-of date; return each exception's status."""
    store = TableStore.for_job(spark, output_dir, "marts")
    waivers_df = waiver_table(spark, waivers)
    return move_marts(
        open_sources(spark, source_dir), store, opening_date, policy, waivers_df
    ).select(
        "exception_id",
        "as_of_date",
        "age_days",
        "severity",
        "original_status",
        "exception_status",
        "waiver_id",
    )
