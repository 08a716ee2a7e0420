"""End-to-end acceptance test for the close: clean books are published and books with injected faults are blocked."""

from collections import ChainMap

from pyspark.sql import DataFrame

from tieout.functions.sql import any_of, literal, named_columns
from tieout.jobs import layers
from tieout.jobs.assurance import inject_all_faults, validate_injected_faults
from tieout.jobs.bookkeeping import build_shadow_books
from tieout.jobs.exports import export_report
from tieout.operators.expected.sound_billing import find_clean_invoice_ids
from tieout.operators.faults.edits import detections
from tieout.operators.joins import lookup_join, union_all
from tieout.operators.kpis import kpi_totals
from tieout.operators.quality.findings import violations
from tieout.parallel import run_concurrently
from tieout.plans.books import Books
from tieout.policy import Terms
from tieout.sources.files import SharedPath
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore

_METRIC_COLUMNS = (
    "exception_count",
    "unvalued_capture_count",
    "valued_capture_amount_eur",
    "reconciled_capture_amount_eur",
    "below_full_rate_count",
)
# Conditions under which the seeded metrics fail to reflect the injected faults.
_NO_DEGRADATION_CONDITIONS = {
    "no_unvalued_capture": "seeded_unvalued_capture_count = 0",
    "no_rate_below_one": "seeded_below_full_rate_count = 0",
    "nothing_unreconciled": "seeded_valued_capture_amount_eur <= greatest(seeded_reconciled_capture_amount_eur, 0)",
}
# These exception codes have a null EUR amount when no FX rate applies.
_ALLOWS_NULL_AMOUNT = "exception_code IN ('MISSING_CAPTURE', 'MISSING_FX_RATE')"


def build_clean_books(books: Books, store: TableStore, terms: Terms) -> Books:
    """Publish the clean invoices, their attempts and events, and the derived settlement, bank and ledger tables."""
    sources = books.sources
    billing_dfs = (
        books.staged("invoices"),
        sources["payment_attempts"],
        books.events_with_fx,
        sources["products"],
    )
    clean_invoice_ids = materialize(find_clean_invoice_ids(*billing_dfs))
    filtered_tables = {
        name: lookup_join(
            sources[name], clean_invoice_ids, "invoice_id", how="left_semi"
        )
        for name in ("invoices", "payment_attempts", "financial_events")
    }
    stored_tables = store.replace_all(
        filtered_tables | {name: sources[name] for name in ("products", "fx_rates")}
    )
    return build_shadow_books(
        Books(ChainMap(stored_tables, sources), books.policy),
        store,
        terms,
        carry_forward=False,
    )


def _run_close_gate(
    books: Books, output: SharedPath, variant: str
) -> tuple[DataFrame, bool]:
    """Run the close gate and return the summary metrics and whether it passed. The marts must already be built."""
    gate_store = TableStore(output.spark, str(output / f"{variant}/gate"))
    is_clean = layers.is_clean(
        layers.publish_layer(layers.close_gate, books, gate_store)
    )
    metrics = {f"{variant}_{metric}": metric for metric in _METRIC_COLUMNS} | {
        f"{variant}_is_published": str(is_clean)
    }
    return kpi_totals(books.finance_daily).select(*named_columns(**metrics)), is_clean


def run_acceptance(books: Books, output: SharedPath, terms: Terms) -> DataFrame:
    """Run the close on clean and fault-seeded books, and return a single-row comparison.

    Writes ``sources``, ``marts`` and ``gate`` stores to both ``clean`` and ``seeded`` under ``output``. ``report``
    is published from whichever variant passes its gate. The ``acceptance`` store holds the ``summary`` table and a
    ``findings`` table listing faults that were undetected or have no amount, metrics that did not degrade, and
    control totals that the marts did not preserve.
    """

    def open_store(name: str) -> TableStore:
        return TableStore(output.spark, str(output / name))

    clean = build_clean_books(books, open_store("clean/sources"), terms)
    clean_totals = layers.publish_layer(layers.marts, clean, open_store("clean/marts"))

    def close_clean_books() -> DataFrame:
        metrics, is_clean = _run_close_gate(clean, output, "clean")
        if is_clean:
            export_report(clean.finance_daily, clean.queue, open_store("report"))
        return metrics

    def build_seeded_books() -> tuple[Books, DataFrame, DataFrame]:
        seeded_store = open_store("seeded/sources")
        faults, seeded = inject_all_faults(clean, seeded_store)
        totals = layers.publish_layer(layers.marts, seeded, open_store("seeded/marts"))
        detections_df = materialize(detections(faults, seeded.queue))
        validate_injected_faults(detections_df, seeded_store, clean)
        seeded_store.commit()
        return seeded, detections_df, totals

    clean_metrics, (seeded, detections_df, seeded_totals) = run_concurrently(
        output.spark, close_clean_books, build_seeded_books
    )
    seeded_metrics, seeded_passed_gate = _run_close_gate(seeded, output, "seeded")
    if seeded_passed_gate:
        export_report(seeded.finance_daily, seeded.queue, open_store("report"))

    count_dfs = [
        clean.sources["invoices"].agg(*named_columns(invoice_count="count(*)")),
        clean.sources["financial_events"].agg(*named_columns(event_count="count(*)")),
        detections_df.agg(
            *named_columns(
                fault_count="count(entity_id)",
                detected_count="count_if(is_detected)",
                _codes="count(*)",
            )
        ),
    ]
    unioned_df = union_all(
        [*count_dfs, clean_metrics, seeded_metrics], fill_missing=True
    )
    is_accepted = f"detected_count = _codes AND NOT {any_of(_NO_DEGRADATION_CONDITIONS.values())} AS is_accepted"
    aggregated_df = unioned_df.agg(
        *named_columns(**{name: f"max({name})" for name in unioned_df.columns})
    )
    results_store = open_store("acceptance")
    summary = results_store.replace(
        "summary", aggregated_df.selectExpr("* EXCEPT (_codes)", is_accepted)
    )
    findings = [
        violations(
            detections_df,
            "coverage",
            ["exception_code"],
            not_detected="NOT is_detected",
            no_amount=f"is_detected AND NOT coalesce(exception_amount_eur > 0, {_ALLOWS_NULL_AMOUNT})",
        ),
        violations(
            summary, "summary", [literal("seeded")], **_NO_DEGRADATION_CONDITIONS
        ),
        violations(
            clean_totals, "clean", ["measure_name"], not_conserved="NOT is_conserved"
        ),
        violations(
            seeded_totals, "seeded", ["measure_name"], not_conserved="NOT is_conserved"
        ),
    ]
    results_store.replace("findings", union_all(findings))
    results_store.commit()
    return summary
