"""Inject faults into a copy of the source tables and report whether the controls detect them."""

from collections import ChainMap

from pyspark.sql import DataFrame

from tieout.errors import DataTestError
from tieout.functions.aggregates import total
from tieout.functions.money import to_money
from tieout.functions.sql import literal, named_columns, inline_rows
from tieout.operators.faults.edits import Fault, apply_faults, detections, fault_log
from tieout.operators.faults.picker import Picker
from tieout.operators.insights.queue import compare_queues
from tieout.operators.joins import union_all
from tieout.operators.quality.findings import violations
from tieout.operators.quality.invariants import exception_policy_checks
from tieout.operators.quality.totals import find_row_count_mismatches
from tieout.plans.books import RECONCILED_TABLES, Books
from tieout.plans.faults import FAMILIES, Family, choose_faults
from tieout.policy import Policy
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore


def inject_fault_family(books: Books, store: TableStore, family: Family) -> DataFrame:
    """Inject one family's faults, publish their ``fault_log``, and return whether each was detected.

    The first eligible entity in sort order is selected even if its control cannot detect the fault, for example
    because it is dated after the as-of date. This exposes gaps in control coverage.
    """

    def run_controls(target_books: Books) -> DataFrame:
        return union_all(
            map(target_books.run_control, family.controls), fill_missing=True
        )

    baseline = materialize(
        run_controls(books).select("exception_code", "entity_type", "entity_id")
    )
    faults = choose_faults([family], books, Picker(baseline, only_detectable=False))
    store.replace("fault_log", fault_log(store.spark, books.sources, faults))
    store.commit()
    seeded_books = Books(
        ChainMap(apply_faults(books.sources, faults), books.sources), books.policy
    )
    detection_results = detections(faults, run_controls(seeded_books))
    return detection_results.select(
        "exception_code", "entity_id", "is_detected", "exception_amount_eur"
    )


def inject_all_faults(books: Books, store: TableStore) -> tuple[list[Fault], Books]:
    """Write a copy of the sources with all sixteen faults, and its ``fault_log``, without committing them."""
    faults = choose_faults(FAMILIES, books, Picker(books.queue, only_detectable=True))
    seeded_tables = {
        name: books.sources[name] for name in RECONCILED_TABLES
    } | apply_faults(books.sources, faults)
    store.replace_all(
        seeded_tables | {"fault_log": fault_log(store.spark, books.sources, faults)}
    )
    return faults, Books(store, books.policy)


def validate_injected_faults(
    detection_results: DataFrame, seeded_store: TableStore, baseline_books: Books
) -> None:
    """Raise :class:`DataTestError` if the seeded copy is not a valid test of the controls.

    The copy is invalid if a fault changed no value, a table's row count changed, or a detected exception has the
    wrong status or severity.
    """
    count_mismatches = find_row_count_mismatches(
        {name: seeded_store[name] for name in RECONCILED_TABLES}, baseline_books.sources
    )
    if (
        failure := _find_invalid_faults(
            detection_results, seeded_store["fault_log"], baseline_books.policy
        )
        .unionByName(count_mismatches)
        .first()
    ):
        raise DataTestError(
            f"{failure.record_key or failure.model_name} fails {failure.check_name}"
        )


def verify_controls(books: Books, store: TableStore) -> DataFrame:
    """Inject all sixteen faults into one copy of the sources, reconcile it, and return one row per exception code.

    Publishes the seeded tables, the ``fault_log``, the returned ``coverage``, the ``impact`` of the faults on
    the valued and reconciled EUR amounts, and the output of :func:`find_coverage_gaps` as ``findings``.
    Nothing is published unless :func:`validate_injected_faults` passes.
    """
    books.share_ledger()
    faults, seeded_books = inject_all_faults(books, store)
    detection_results = detections(faults, seeded_books.queue)
    exception_counts = compare_queues(baseline=books.queue, seeded=seeded_books.queue)
    results = store.replace_all(
        {
            "coverage": detection_results.join(
                exception_counts, "exception_code", "left"
            ).selectExpr(
                "exception_code",
                "entity_id",
                "coalesce(baseline_count, 0) AS baseline_count",
                "coalesce(seeded_count, 0) AS seeded_count",
                "is_detected",
            ),
            "impact": _compute_fault_impact(books, seeded_books),
        }
    )
    validate_injected_faults(detection_results, store, books)
    store.replace("findings", find_coverage_gaps(**results))
    store.commit()
    return results["coverage"]


def _compute_fault_impact(baseline_books: Books, seeded_books: Books) -> DataFrame:
    """Return the valued and reconciled EUR totals before and after fault injection, and their ``change``."""
    measures = ("valued_capture_amount_eur", "reconciled_capture_amount_eur")
    unpivot_expr = inline_rows(
        *({"measure_name": literal(name), "amount": name} for name in measures)
    )
    return (
        baseline_books.payment_daily.selectExpr("false AS is_seeded", unpivot_expr)
        .union(seeded_books.payment_daily.selectExpr("true", unpivot_expr))
        .groupBy("measure_name")
        .agg(
            *named_columns(
                baseline=total("amount", "NOT is_seeded"),
                seeded=total("amount", "is_seeded"),
            )
        )
        .selectExpr("*", f"{to_money('seeded - baseline')} AS change")
    )


def find_coverage_gaps(coverage: DataFrame, impact: DataFrame) -> DataFrame:
    """Return a finding for each undetected fault, and one if neither the valued nor the reconciled EUR decreased.

    A decrease in either total is enough, because a fault may affect a capture that was already unreconciled.
    """
    is_undetected = "entity_id IS NOT NULL AND NOT is_detected"
    min_change = impact.selectExpr("min(struct(change, measure_name)) AS worst").select(
        "worst.*"
    )
    return violations(
        coverage, "coverage", ["exception_code"], not_detected=is_undetected
    ).union(violations(min_change, "impact", ["measure_name"], not_worse="change >= 0"))


def _find_invalid_faults(
    detection_results: DataFrame, fault_log_df: DataFrame, policy: Policy
) -> DataFrame:
    logged_codes = fault_log_df.selectExpr(
        "exception_code", "true AS is_logged"
    ).distinct()
    return violations(
        detection_results.join(logged_codes, "exception_code", "left"),
        "coverage",
        ["exception_code"],
        nothing_changed="entity_id IS NOT NULL AND is_logged IS NULL",
        **{
            check: f"is_detected AND ({condition})"
            for check, condition in exception_policy_checks(policy).items()
        },
    )
