"""Publish the report for Finance."""

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import DataTestError
from tieout.operators.reports import DAILY_SUMMARY, EXCEPTION_QUEUE, compare_report
from tieout.session import configure
from tieout.sources.store import TableStore


def export_report(
    finance_daily: DataFrame, exceptions: DataFrame, store: TableStore
) -> DataFrame:
    """Publish the marts as the CSV tables ``daily_summary`` and ``exception_queue``, and return their totals.

    Reading a table's part files in filename order yields its rows in report order. The report is read back
    and validated against the marts before it replaces the previous one.

    Raises:
        DataTestError: The written report does not match the marts.
    """
    report = store.replace_all(
        {
            "daily_summary": DAILY_SUMMARY.sorted(finance_daily),
            "exception_queue": EXCEPTION_QUEUE.sorted(exceptions),
        },
        "csv",
    )
    totals = store.replace(
        "totals", compare_report(*report.values(), finance_daily, exceptions)
    )
    if not totals.first().is_faithful:
        raise DataTestError(
            "the written report differs from the marts, so the previous one stays in place"
        )
    store.commit()
    return totals


def export_stored_marts(
    spark: SparkSession, marts_dir: str, output_dir: str
) -> DataFrame:
    """Publish the report from previously built marts, and return the totals of the written report."""
    marts = TableStore(configure(spark), marts_dir)
    return export_report(
        marts["finance_daily"],
        marts["reconciliation_exceptions"],
        TableStore(spark, output_dir),
    )
