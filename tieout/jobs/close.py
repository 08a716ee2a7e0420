"""Run the end-to-end reconciliation pipeline, from landed files to the published report."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import TieoutError
from tieout.functions.aggregates import total
from tieout.functions.sql import named_columns
from tieout.jobs import layers
from tieout.jobs.exports import export_report
from tieout.jobs.lease import exclusive_use
from tieout.jobs.loading import load_runs
from tieout.jobs.rates import load_rates
from tieout.operators.joins import union_all
from tieout.plans.books import Books
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.session import configure
from tieout.sources.catalog import TABLES
from tieout.sources.files import SharedPath
from tieout.sources.rate_files import read_rate_files
from tieout.sources.run_folders import read_runs
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources

log = logging.getLogger(__name__)

MAX_RETRIES = 2
Result = TypeVar("Result")


def run_close(
    spark: SparkSession,
    inputs: Sources,
    output_dir: str,
    policy: Policy,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Load the inputs, build and test each layer, and publish the report only if the close checks pass.

    Each stage commits to its own store under ``output_dir``: ``warehouse``, ``staging``, ``matching``,
    ``marts``, ``gate`` and ``report``. Failed stages are retried. A rerun skips runs that are already loaded
    and layers built from the same tables and policy, so an interrupted close can resume. A run that has lost
    its lease on ``output_dir`` aborts before its next commit.

    Args:
        inputs: ``delivery_records``, ``fx_files``, and any source tables used to initialize the warehouse.
        stop_on_failure: Stop at the first layer with a failed data test, instead of only recording it.

    Returns:
        A single row of totals. An unpublished report is not an error: ``is_published`` is false in that case.
    """
    output_path = SharedPath(spark, output_dir)
    with exclusive_use(output_path) as confirm_lease:

        def open_store(name: str) -> TableStore:
            store = TableStore(spark, str(output_path / name))
            store.before_commit = confirm_lease
            return store

        def run_stage(name: str, stage_fn: Callable[[TableStore], Result]) -> Result:
            return _with_retries(name, lambda: stage_fn(open_store(name)))

        load_log = run_stage(
            "warehouse",
            lambda store: load_runs(inputs["delivery_records"], store, inputs),
        )
        rates = run_stage(
            "warehouse", lambda store: load_rates(inputs["fx_files"], store, inputs)
        )
        warehouse = TableStore(spark, str(output_path / "warehouse"))
        books = Books(warehouse, policy)
        input_fingerprint = hashlib.sha256(
            repr((policy, [warehouse.folders(name) for name in TABLES])).encode()
        ).hexdigest()

        def build_layer(
            name: str, builder: layers.LayerBuilder, is_strict: bool
        ) -> DataFrame:
            return run_stage(
                name,
                lambda store: layers.publish_layer(
                    builder, books, store, is_strict, input_fingerprint
                ),
            )

        build_layer("staging", layers.staging, stop_on_failure)
        build_layer("matching", layers.matching, stop_on_failure)
        build_layer("marts", layers.marts, stop_on_failure)
        scorecard = build_layer("gate", layers.close_gate, is_strict=False)
        if layers.is_clean(scorecard):
            run_stage(
                "report",
                lambda store: export_report(books.finance_daily, books.queue, store),
            )
    return _summarize_close(books, load_log, rates, scorecard)


def close_from_files(
    spark: SparkSession,
    run_folders: Sequence[str],
    extracts_dir: str,
    output_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Run the full close from run folders of CSV files and a folder of FX rate extracts."""
    configure(spark)
    inputs = {
        "delivery_records": read_runs(spark, run_folders),
        "fx_files": read_rate_files(spark, extracts_dir, "EXTRACT"),
    }
    return run_close(spark, inputs, output_dir, policy, stop_on_failure)


def _with_retries(stage_name: str, stage_fn: Callable[[], Result]) -> Result:
    for attempt in range(1, MAX_RETRIES + 1):
        try:
            return stage_fn()
        except TieoutError:
            raise
        except Exception:
            log.warning(
                "stage %s failed on attempt %d and is tried again",
                stage_name,
                attempt,
                exc_info=True,
            )
    return stage_fn()


def _summarize_close(
    books: Books, load_log: DataFrame, rates: DataFrame, scorecard: DataFrame
) -> DataFrame:
    runs = load_log.select("run_id", "is_accepted").distinct()
    aggregates = [
        runs.agg(
            *named_columns(
                accepted_run_count="count_if(is_accepted)",
                refused_run_count="count_if(NOT is_accepted)",
            )
        ),
        rates.agg(*named_columns(fx_rate_count="count(*)")),
        books.payment_reconciliation.agg(*named_columns(capture_count="count(*)")),
        books.settlement_reconciliation.agg(
            *named_columns(settlement_count="count(*)")
        ),
        books.queue.agg(*named_columns(exception_count="count(*)")),
        books.finance_daily.agg(
            *named_columns(
                daily_row_count="count(*)",
                valued_capture_amount_eur=total("valued_capture_amount_eur"),
                reconciled_capture_amount_eur=total("reconciled_capture_amount_eur"),
            )
        ),
        scorecard.agg(*named_columns(failed_check_count="count_if(NOT is_passed)")),
    ]
    combined = union_all(aggregates, fill_missing=True)
    return combined.agg(
        *named_columns(**{name: f"max({name})" for name in combined.columns})
    ).selectExpr("*", "failed_check_count = 0 AS is_published")
