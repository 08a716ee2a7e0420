"""Queries that derive expected invoices, payouts and postings, and compare them with the actual records."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import bookkeeping
from tieout.operators.expected import billing, postings, pricing
from tieout.operators.insights.queue import compare_queues
from tieout.plans.books import Books
from tieout.policy import (
    CLOSING_MONTH,
    DEFAULT_POLICY,
    DEFAULT_TERMS,
    Period,
    Policy,
    Terms,
)
from tieout.sources.store import TableStore
from tieout.sources.tables import open_sources

BILLING_QUARTER = Period(date(2026, 1, 1), date(2026, 3, 31))


def billing_schedule(
    spark: SparkSession,
    source_dir: str,
    *,
    period: Period = BILLING_QUARTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each subscription's scheduled billing dates within a period."""
    store = TableStore.for_job(spark, output_dir, "schedule")
    return bookkeeping.schedule_billing(open_sources(spark, source_dir), store, period)


def price_invoices(
    spark: SparkSession,
    source_dir: str,
    *,
    period: Period = BILLING_QUARTER,
    tax_rate: Decimal = Decimal(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Issue an invoice at list price for each scheduled billing date. Reruns are idempotent."""
    store = TableStore.for_job(spark, output_dir, "billing")
    return bookkeeping.issue_invoices(
        open_sources(spark, source_dir), store, period, tax_rate
    )


def billing_completeness(
    spark: SparkSession, source_dir: str, *, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Find billing dates with missing, duplicate or mispriced invoices, and invoices that were not scheduled."""
    sources = open_sources(spark, source_dir)
    schedule = billing.build_billing_schedule(
        sources["subscriptions"], sources["products"], period
    )
    return billing.find_billing_discrepancies(schedule, sources["invoices"], period)


def price_settlement_items(
    spark: SparkSession,
    source_dir: str,
    *,
    terms: Terms = DEFAULT_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each event's expected FX rate and gross, fee and net amounts under the provider's contract terms."""
    store = TableStore.for_job(spark, output_dir, "pricing")
    return bookkeeping.price_events(Books.open(spark, source_dir), store, terms)


def batch_payouts(
    spark: SparkSession,
    source_dir: str,
    *,
    terms: Terms = DEFAULT_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Batch priced events into expected daily payouts. A day with a zero or negative net is carried forward."""
    store = TableStore.for_job(spark, output_dir, "payouts")
    return bookkeeping.publish_settlements(Books.open(spark, source_dir), store, terms)


def expected_bank_receipts(
    spark: SparkSession, source_dir: str, *, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the expected bank statement credit for each paid payout."""
    return pricing.build_expected_receipts(
        open_sources(spark, source_dir)["settlements"], terms
    )


def provider_fee_audit(
    spark: SparkSession, source_dir: str, *, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Find settlement items that are inconsistent with the provider's own FX rate and the contracted fees."""
    sources = open_sources(spark, source_dir)
    return pricing.find_mischarged_items(
        sources["settlement_items"], sources["financial_events"], terms
    )


def post_event_journals(
    spark: SparkSession,
    source_dir: str,
    *,
    terms: Terms = DEFAULT_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Post a debit and a credit for each event at the reference FX rate. Reruns are idempotent."""
    store = TableStore.for_job(spark, output_dir, "ledger")
    return bookkeeping.post_events(Books.open(spark, source_dir), store, terms)


def post_settlement_journals(
    spark: SparkSession,
    source_dir: str,
    *,
    terms: Terms = DEFAULT_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Post bank and fee lines against the clearing account for each payout. Reruns are idempotent."""
    store = TableStore.for_job(spark, output_dir, "ledger")
    return bookkeeping.post_settlements(
        open_sources(spark, source_dir)["settlements"], store, terms
    )


def correcting_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correcting journal lines needed to make the actual postings match the expected ones."""
    books = Books.open(spark, source_dir)
    expected_lines = postings.build_event_journals(
        bookkeeping.get_events_with_rates(books), DEFAULT_TERMS
    ).union(
        postings.build_settlement_journals(books.sources["settlements"], DEFAULT_TERMS)
    )
    return postings.compute_corrections(
        expected_lines, books.sources["journal_lines"], books.entry_totals
    )


def shadow_books_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    terms: Terms = DEFAULT_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare actual exceptions per code with a baseline that assumes an error-free provider, bank and ledger."""
    books = Books.open(spark, source_dir, policy)
    shadow_books = bookkeeping.build_shadow_books(
        books, TableStore.for_job(spark, output_dir, "shadow"), terms
    )
    return compare_queues(actual=books.raised, shadow=shadow_books.raised)
