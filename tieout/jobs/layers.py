"""Build, test and publish the staging, matching and mart layers, and run the close checks.

Each layer is written, read back and tested before it is committed. Alongside its models it publishes
``findings`` (the rows that failed a test) and ``summary`` (its control totals).
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import DataTestError
from tieout.jobs import mart_checks
from tieout.operators.joins import union_all
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.quality import findings, gate, invariants, tables, totals, types
from tieout.operators.staging import AMOUNT_COLUMN_RENAMES
from tieout.parallel import map_concurrently
from tieout.plans.books import Books
from tieout.shapes import MODEL_SCHEMAS
from tieout.sources.catalog import TABLES
from tieout.sources.scratch import materialize
from tieout.sources.store import WriteLayout, TableStore
from tieout.sources.tables import open_sources, validate_source_schemas

LayerBuilder = Callable[[Books, TableStore], None]

# Maps each matching model to the column summed for its control total.
_CONTROL_TOTAL_COLUMNS = {
    "events_with_fx": "signed_event_amount_eur",
    "capture_lifecycle": "net_capture_amount_eur",
    "invoice_payment_summary": "net_payment_amount_eur",
    "event_settlement_mapping": "settlement_net_eur_amount",
    "settlement_bank_context": "bank_minus_settlement_amount",
    "journal_entries": "journal_balance_difference_eur",
    "source_reference_summary": "posted_journal_balance_difference_eur",
    "event_accounting_context": "ledger_debit_minus_expected_amount_eur",
    "settlement_accounting_context": "ledger_bank_minus_expected_amount_eur",
}

# Maps each fact table to the date column used to partition it by month.
FACT_DATE_COLUMNS = {
    "payment_reconciliation": "capture_date",
    "settlement_reconciliation": "settlement_date",
}


def publish_layer(
    builder: LayerBuilder,
    books: Books,
    store: TableStore,
    stop_on_failure: bool = False,
    built_from: str | None = None,
) -> DataFrame:
    """Write and commit a layer, point ``books`` at its stored models, and return its summary.

    Args:
        stop_on_failure: Raise :class:`DataTestError` instead of committing if any test fails.
        built_from: Fingerprint of the input. The rebuild is skipped if it matches that of the store's last build.
    """
    is_current = built_from is not None and store.notes.get("built_from") == built_from
    if not is_current:
        builder(books, store)
    if stop_on_failure:
        require_no_findings(store)
    if is_current:
        books.adopt(store)
    else:
        store.commit(built_from=built_from)
    return store["summary"]


def require_no_findings(store: TableStore) -> None:
    """Raise :class:`DataTestError` if the store's ``findings`` table contains any test failure."""
    if (failure := store["findings"].first()) is not None:
        folders = " and ".join(store.folders("findings"))
        raise DataTestError(
            f"{failure.model_name} fails {failure.check_name}; all findings are in {folders}"
        )


def publish_model(books: Books, name: str, output_dir: str | None) -> DataFrame:
    """Overwrite a single model in a store without running tests, and return the stored table."""
    df = getattr(books, name)
    store = TableStore.for_job(df.sparkSession, output_dir, name)
    stored = store.replace(name, df)
    store.commit(built_from=None)
    return stored


def staging(books: Books, store: TableStore) -> None:
    """Stage and test the ten source tables. A missing table, type mismatch or amount overflow fails the job."""
    sources = books.sources
    validate_source_schemas(store.spark, sources)
    staged = store.replace_all({name: books.staged(name) for name in TABLES})
    rates = sources["fx_rates"]
    expected_rate_rows = rates.filter("currency != 'EUR'").unionByName(
        rates.dropDuplicates(["rate_date"])
    )
    expected = {name: sources[name] for name in TABLES} | {
        "fx_rates": expected_rate_rows
    }
    failures = [
        totals.find_row_count_mismatches(staged, expected),
        types.find_mistyped_columns(store.spark, staged),
        tables.run_source_checks(sources),
        *(
            findings.violations(staged[name], name, TABLES[name].key_columns, **checks)
            for name, checks in invariants.STAGING_INVARIANTS.items()
        ),
    ]
    _write_findings_and_summary(
        store,
        failures,
        union_all(
            totals.amount_totals(staged[name], name) for name in AMOUNT_COLUMN_RENAMES
        ),
    )


def check_stored_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report the type and range of every amount and rate column in stored staging tables, using the file schemas."""
    stored = open_sources(spark, staging_dir)
    staged_tables = map_concurrently(
        spark,
        stored.as_written,
        (name for name in types.DECLARED_TYPES if name in stored),
    )
    return types.check_staged_types(spark, staged_tables)


def matching(books: Books, store: TableStore) -> None:
    """Build and test the nine matching models.

    Valued events and journal entries are written first, because the other models depend on them.
    """
    upstream_models = ("events_with_fx", "journal_entries")
    _write_models(books, store, upstream_models)
    _write_models(
        books,
        store,
        (name for name in _CONTROL_TOTAL_COLUMNS if name not in upstream_models),
    )
    key_counts = materialize(_count_model_keys(books, _CONTROL_TOTAL_COLUMNS))
    failures = [
        findings.key_findings(key_counts),
        invariants.find_stale_rates(books.events_with_fx, books.staged("fx_rates")),
        invariants.find_row_violations(
            {name: store[name] for name in _CONTROL_TOTAL_COLUMNS},
            invariants.MATCHING_INVARIANTS,
        ),
    ]
    _write_findings_and_summary(
        store, failures, totals.model_totals(store, _CONTROL_TOTAL_COLUMNS, key_counts)
    )


def marts(books: Books, store: TableStore) -> None:
    """Build the two fact tables, the exception queue and the daily mart, and reconcile them to their sources."""
    books.share_ledger()
    _write_models(books, store, [*FACT_DATE_COLUMNS, "reconciliation_exceptions"])
    _write_models(books, store, ["finance_daily"])
    mart_checks.check_all(store, books.sources, books.policy)


def close_gate(books: Books, store: TableStore) -> None:
    """Run the nine close checks and write the key of every failing row to ``findings``."""
    # Build journal entries first so that the models planned afterwards reuse the shared ledger.
    model_names = ["journal_entries", *(check.model for check in gate.CHECKS.values())]
    models = {
        name: (
            books.queue if name == "reconciliation_exceptions" else getattr(books, name)
        )
        for name in model_names
    }
    check_results = materialize(gate.run_checks(models))
    _write_findings_and_summary(
        store,
        [gate.get_failing_keys(check_results)],
        gate.build_scorecard(check_results),
    )


def is_clean(scorecard: DataFrame) -> bool:
    """Return whether every check in the :func:`close_gate` summary passed."""
    return scorecard.filter("NOT is_passed").isEmpty()


def _write_models(books: Books, store: TableStore, model_names: Iterable[str]) -> None:
    """Write the models concurrently and point ``books`` at the stored tables.

    A final fact row is wider than any row shuffled by its joins, so the task that produces it also writes it,
    avoiding another shuffle.
    """
    models = {name: getattr(books, name) for name in model_names}

    def write_model(name: str) -> DataFrame:
        return store.replace(
            name,
            models[name],
            layout=WriteLayout(by_month_of=FACT_DATE_COLUMNS.get(name)),
            across_files=False,
        )

    books.adopt(map_concurrently(store.spark, write_model, models))


def _write_findings_and_summary(
    store: TableStore, failures: Iterable[DataFrame], summary: DataFrame
) -> None:
    store.replace_all({"findings": union_all(failures), "summary": summary})


def _count_model_keys(books: Books, model_names: Iterable[str]) -> DataFrame:
    return union_all(
        findings.key_census(
            getattr(books, name),
            name,
            MODEL_SCHEMAS[name].key,
            _get_expected_keys(books, MODEL_SCHEMAS[name].key),
        )
        for name in model_names
    )


def _get_expected_keys(books: Books, key: tuple[str, ...]) -> DataFrame:
    """Return the key values expected in a model with this key, taken from its driving table."""
    match key:
        case ("capture_id",):
            return (
                books.sources["financial_events"]
                .filter(IS_CAPTURE)
                .select("financial_event_id")
            )
        case ("journal_entry_id",):
            return books.sources["journal_lines"].select(*key)
        case ("source_reference_type", "source_reference"):
            return books.journal_entries.select(*key).dropna()
    (source_name,) = (
        name for name, table in TABLES.items() if table.key_columns == key
    )
    return books.sources[source_name].select(*key)
