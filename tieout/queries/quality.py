"""Data quality checks for the source tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.quality import consistency, links, tables
from tieout.plans.books import Books
from tieout.sources.tables import open_sources


def check_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing values in each required column of the ten source tables."""
    return tables.check_required_columns(open_sources(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values outside their column's accepted set, with occurrence counts."""
    return tables.find_unaccepted_values(open_sources(spark, source_dir))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys, provider IDs and bank references, and events that are settled more than once."""
    return tables.find_duplicate_keys(open_sources(spark, source_dir))


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    checked_at: datetime = datetime(2026, 2, 10, 12, tzinfo=UTC)
) -> DataFrame:
    """Check each source table's freshness at ``checked_at`` against its system's warning and error thresholds."""
    return tables.freshness(open_sources(spark, source_dir), checked_at)


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys in the source tables that are null or have no matching parent record."""
    return links.find_orphan_records(open_sources(spark, source_dir))


def ambiguous_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find events and payouts with multiple matches, which no exception rule reports."""
    books = Books.open(spark, source_dir)
    return links.find_ambiguous_matches(books.sources, books.entry_totals)


def billing_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find invoices, payment attempts and events that are inconsistent internally or with their parent, by rule."""
    return consistency.find_billing_inconsistencies(open_sources(spark, source_dir))
