"""Queries for the matching models and the two fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.layers import publish_model
from tieout.plans.books import Books
from tieout.policy import DEFAULT_POLICY, Policy


def events_with_fx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each provider event to EUR at the latest FX rate published on or before its UTC date."""
    return Books.open(spark, source_dir).events_with_fx


def capture_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each capture with its refunds, chargebacks and net amount."""
    return Books.open(spark, source_dir).capture_lifecycle


def invoice_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice with its payment attempts and its captured, reversed and net amounts."""
    return Books.open(spark, source_dir).invoice_payment_summary


def event_settlement_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event with its payout, settlement delay in days and provider FX rate variance."""
    return Books.open(spark, source_dir).event_settlement_mapping


def settlement_bank_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payout with its item totals and matching bank credit."""
    return Books.open(spark, source_dir).settlement_bank_context


def journal_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each journal entry with the attributes its lines share, its amounts per account and its balance."""
    return Books.open(spark, source_dir).journal_entries


def source_reference_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the posted entries and amounts for each event or payout referenced in the ledger."""
    return Books.open(spark, source_dir).source_reference_summary


def event_accounting_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's EUR amount with the amounts posted to the two accounts expected for its type."""
    return Books.open(spark, source_dir).event_accounting_context


def settlement_accounting_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payout's net, fee and gross amounts with its posted bank, fee and clearing legs."""
    return Books.open(spark, source_dir).settlement_accounting_context


def payment_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the capture fact table: each capture with its invoice, payout, posting and reconciliation flags."""
    return publish_model(
        Books.open(spark, source_dir, policy), "payment_reconciliation", output_dir
    )


def settlement_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None
) -> DataFrame:
    """Publish the payout fact table: each payout with its items, receipt, posting and reconciliation flags."""
    return publish_model(
        Books.open(spark, source_dir, policy), "settlement_reconciliation", output_dir
    )
