"""Queries for cash, payment provider and audit analytics."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.clearing import reconcile_clearing_balance
from tieout.jobs.lateness import score_period
from tieout.operators.insights import audit, cash, provider, receipts, split_receipts
from tieout.plans.books import Books
from tieout.policy import CLOSING_MONTH, DEFAULT_POLICY, Period, Policy
from tieout.sources.store import TableStore
from tieout.sources.tables import open_sources

BACKLOG_PERIOD = Period(date(2025, 10, 1), date(2026, 1, 31))


def invoice_to_cash_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each invoice to the bank and the ledger, reporting the stage reached and the time to cash."""
    books = Books.open(spark, source_dir)
    return cash.trace_invoices(books.sources, books.entry_totals)


def clearing_balance_proof(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile the provider clearing balance on the as-of date exactly to cash in transit and discrepancies."""
    store = TableStore.for_job(spark, output_dir, "clearing")
    return reconcile_clearing_balance(Books.open(spark, source_dir, policy), store)


def unsettled_backlog_history(
    spark: SparkSession,
    source_dir: str,
    *,
    period: Period = BACKLOG_PERIOD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the provider's historical unsettled balance per day and currency, split into pending and overdue."""
    books = Books.open(spark, source_dir)
    items = books.sources["settlement_items"]
    settlements = books.sources["settlements"]
    return cash.backlog_history(
        books.events_with_fx, items, settlements, period, policy
    )


def trial_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each ledger account's opening balance, posted movements and closing balance per day."""
    return cash.trial_balance(open_sources(spark, source_dir)["journal_lines"])


def _get_unmatched_payouts_and_credits(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = open_sources(spark, source_dir)
    tables = sources["settlements"], sources["statement_transactions"]
    return receipts.find_unmatched_payouts(*tables), receipts.find_unmatched_credits(
        *tables
    )


def bank_match_suggestions(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Suggest the best unmatched bank credit for each paid payout without a receipt, for manual review."""
    return receipts.suggest_receipts(
        *_get_unmatched_payouts_and_credits(spark, source_dir), policy.bank_days
    )


def split_receipt_matching(
    spark: SparkSession, source_dir: str, *, max_days: int = 4
) -> DataFrame:
    """Match each payout without a receipt to the unmatched credits that sum to it, or report why there is no match.

    ``max_days`` exceeds the bank's usual grace period, because a second instalment arrives after the first.
    """
    return split_receipts.match_split_receipts(
        *_get_unmatched_payouts_and_credits(spark, source_dir), max_days
    )


def fx_spread_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cost of the provider's FX spread and fees against reference rates, per month and currency."""
    return provider.compute_spread_cost(Books.open(spark, source_dir).itemized_events)


def fx_spread_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    deviations: int = 5,
    floor: Decimal = Decimal("0.0001"),
) -> DataFrame:
    """Find conversions whose FX spread is an outlier for their currency, even if it is within the fixed threshold."""
    return provider.find_spread_outliers(
        Books.open(spark, source_dir).itemized_events, policy, deviations, floor
    )


def payment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute median and tail quantiles of capture value, payout delay and FX variance per currency to tune limits."""
    return provider.capture_quantiles(
        Books.open(spark, source_dir).event_settlement_mapping
    )


def fee_schedule_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the variable and fixed fee for each payment method from the provider's settlement items."""
    sources = open_sources(spark, source_dir)
    return provider.fit_fee_schedule(
        sources["settlement_items"],
        sources["financial_events"],
        sources["payment_attempts"],
    )


def late_settlement_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    period: Period = CLOSING_MONTH,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of late settlement for each event in a period, training on earlier events."""
    store = TableStore.for_job(spark, output_dir, "lateness")
    return score_period(Books.open(spark, source_dir, policy), store, period)


def monetary_unit_sample(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    size: int = 200,
) -> DataFrame:
    """Draw an audit sample of captures in which every euro has the same probability of selection."""
    return audit.monetary_unit_sample(
        Books.open(spark, source_dir).events_with_fx, policy, size
    )


def refund_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each refund and chargeback to its root capture, or report why it has none."""
    return audit.trace_root_captures(
        open_sources(spark, source_dir)["financial_events"]
    )
