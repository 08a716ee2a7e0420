"""Queries for capture status, daily metrics and the finance report."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.exports import export_report
from tieout.jobs.layers import publish_model
from tieout.operators import kpis
from tieout.operators.insights.queue import estimate_affected_customers
from tieout.operators.reports import DAILY_SUMMARY, EXCEPTION_QUEUE
from tieout.plans.books import Books
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore


def capture_status(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each capture's status from the exceptions on the capture, its reversals, its invoice and its payout."""
    return Books.open(spark, source_dir, policy).capture_status


def capture_exception_links(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Link captures to the exceptions that affect them, to explain why a capture is not reconciled."""
    books = Books.open(spark, source_dir, policy)
    return kpis.link_captures_to_exceptions(
        books.linked_captures, books.queue, books.sources["financial_events"]
    )


def invoice_daily(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate issued, paid, written-off and captured invoices by date, product and currency."""
    return Books.open(spark, source_dir, policy).invoice_daily


def payment_daily(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute captured and reversed amounts and the reconciliation rate by capture date, product and currency."""
    return Books.open(spark, source_dir, policy).payment_daily


def exception_daily(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate EUR exposure and exception counts per status and severity by date, product and currency."""
    return kpis.exception_daily(Books.open(spark, source_dir, policy).raised)


def finance_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the daily finance table, which combines the invoice, payment and exception metrics."""
    return publish_model(
        Books.open(spark, source_dir, policy), "finance_daily", output_dir
    )


def kpi_rollup(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up KPIs by month and product family, with subtotals and a grand total."""
    return kpis.kpi_rollup(Books.open(spark, source_dir, policy).finance_daily)


def affected_customer_counts(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the counts of paying customers and of customers affected by an open break, per month and overall."""
    return estimate_affected_customers(
        Books.open(spark, source_dir, policy).judged_captures, policy
    )


def daily_summary_report(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Format the daily finance table as a report, with rows numbered by date, product and currency."""
    return DAILY_SUMMARY.numbered(Books.open(spark, source_dir, policy).finance_daily)


def exception_queue_report(
    spark: SparkSession, source_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Format the exception queue as a report, with rows numbered by descending severity."""
    return EXCEPTION_QUEUE.numbered(Books.open(spark, source_dir, policy).queue)


def export_finance_report(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Export the report as CSV, regardless of the exceptions it lists, and return totals read back from the output."""
    books = Books.open(spark, source_dir, policy)
    store = TableStore.for_job(spark, output_dir, "report")
    return export_report(materialize(books.finance_daily), books.queue, store)
