"""Build and test warehouse layers, or run the financial close end to end."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import layers, refresh
from tieout.jobs.close import run_close
from tieout.operators.quality.types import DECLARED_TYPES
from tieout.plans.books import Books
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.sources.scratch import resolve_output_dir
from tieout.sources.store import TableStore
from tieout.sources.tables import open_sources


def build_staging_layer(
    spark: SparkSession,
    source_dir: str,
    *,
    stop_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and test the ten staged tables; return the control total of each amount column."""
    store = TableStore.for_job(spark, output_dir, "staging")
    return layers.publish_layer(
        layers.staging, Books.open(spark, source_dir), store, stop_on_failure
    )


def check_staged_types(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage and write the tables with amount or rate columns; return each such column's stored type and range."""
    books = Books.open(spark, source_dir)
    store = TableStore.for_job(spark, output_dir, "staging")
    store.replace_all({name: books.staged(name) for name in DECLARED_TYPES})
    store.commit(built_from=None)
    return layers.check_stored_staging(spark, str(store.root))


def build_matching_layer(
    spark: SparkSession,
    source_dir: str,
    *,
    stop_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and test the nine matching models; return each one's key counts and control total."""
    store = TableStore.for_job(spark, output_dir, "matching")
    return layers.publish_layer(
        layers.matching, Books.open(spark, source_dir), store, stop_on_failure
    )


def build_marts(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    stop_on_failure: bool = False,
    bucket_by_event: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and test the four marts; return six control totals that should match between sources and marts.

    With ``bucket_by_event``, the marts share join inputs bucketed by event ID (:meth:`Books.bucket_by_event`).
    """
    books = Books.open(spark, source_dir, policy)
    store = TableStore.for_job(spark, output_dir, "marts")
    if bucket_by_event:
        books.bucket_by_event()
    return layers.publish_layer(layers.marts, books, store, stop_on_failure)


def refresh_marts(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the landed files and incrementally refresh the four marts; return the changed row counts."""
    store = TableStore.for_job(spark, output_dir, "marts")
    return refresh.load_and_refresh(
        open_sources(spark, source_dir), store, policy, refresh.refresh_marts
    )


def clean_close_gate(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nine checks required for a fully reconciled close and publish the failing keys.

    :func:`tieout.jobs.layers.is_clean` reduces the result to a single pass/fail status.
    """
    store = TableStore.for_job(spark, output_dir, "gate")
    return layers.publish_layer(
        layers.close_gate, Books.open(spark, source_dir, policy), store
    )


def reconciliation_run(
    spark: SparkSession,
    source_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    stop_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the landed files, build every layer, run the close checks, and publish the report if they pass."""
    output_path = resolve_output_dir(spark, output_dir, "close")
    return run_close(
        spark, open_sources(spark, source_dir), output_path, policy, stop_on_failure
    )
