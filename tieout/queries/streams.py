"""Streaming jobs that process the files currently in ``source_dir`` and return their output table.

When rerun with the same ``output_dir``, a job reads only the files that have arrived since its last run. Given a
trigger interval such as ``every="5 minutes"``, it polls for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.policy import DEFAULT_POLICY, Policy
from tieout.sources.catalog import TABLES
from tieout.sources.scratch import resolve_output_dir
from tieout.sources.tables import SourceFolder
from tieout.streaming import matching, totals
from tieout.streaming.ingest import ingest


def _ingest_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    output_dir: str | None,
    every: str | None,
) -> DataFrame:
    sources = SourceFolder(spark, source_dir)
    output_path = resolve_output_dir(spark, output_dir, name)
    return ingest(
        sources.stream("delivery_records"),
        TABLES[name],
        sources[name],
        output_path,
        every,
    ).drop("_loaded_at")


def stream_event_ingest(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest events from landing files that are not already stored, keeping the first record for each ID."""
    return _ingest_table(spark, source_dir, "financial_events", output_dir, every)


def stream_invoice_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert landing snapshots into the invoice table. The latest run takes precedence regardless of arrival order."""
    return _ingest_table(spark, source_dir, "invoices", output_dir, every)


def stream_daily_eur_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running daily event totals in the original currency and in EUR, with the late-arriving portion."""
    sources = SourceFolder(spark, source_dir)
    output_path = resolve_output_dir(spark, output_dir, "volume")
    return totals.track_daily_volume(
        sources.stream("financial_events"), sources["fx_rates"], output_path, every
    )


def stream_journal_balance(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track unbalanced journal entries, based on the lines received so far."""
    lines = SourceFolder(spark, source_dir).stream("journal_lines")
    return totals.track_unbalanced_entries(
        lines, resolve_output_dir(spark, output_dir, "balance"), policy, every
    )


def stream_settlement_matching(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each event's settlement status: pending, missing, settled, late, undated or ambiguous."""
    streams = map(
        SourceFolder(spark, source_dir).stream,
        ("financial_events", "settlement_items", "settlements"),
    )
    return matching.match_settlements(
        *streams, resolve_output_dir(spark, output_dir, "settling"), policy, every
    )


def stream_bank_matching(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each paid payout's bank receipt status: pending, missing, received, mismatched, unchecked or ambiguous."""
    streams = map(
        SourceFolder(spark, source_dir).stream,
        ("settlements", "statement_transactions"),
    )
    return matching.match_receipts(
        *streams, resolve_output_dir(spark, output_dir, "cash"), policy, every
    )
