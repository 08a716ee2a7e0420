"""Test each layer's data quality checks, the report and the end-to-end financial close."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.scenarios import SourceDataBuilder
from tests.support import (
    bag,
    delivery_records,
    collect_dicts,
    build_run_files,
    write_run,
)
from tieout import Books, Policy
from tieout.errors import ConcurrentRunError, DataTestError, SchemaError
from tieout.jobs import close, layers
from tieout.jobs.exports import export_stored_marts
from tieout.operators.quality import invariants
from tieout.operators.quality.totals import amount_totals
from tieout.operators.quality.types import find_mistyped_columns
from tieout.queries import builds
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore

INVARIANTS = (
    invariants.STAGING_INVARIANTS
    | invariants.MATCHING_INVARIANTS
    | invariants.marts(Policy())
)


def build_valid_sources():
    builder = SourceDataBuilder()
    builder.reversal(builder.sale(), 500)
    builder.sale(999, "EUR", date(2026, 1, 20))
    return builder


def test_close_resumes_after_failure_and_publishes_only_when_checks_pass(
    spark, tmp_path, monkeypatch
):
    builder = build_valid_sources()
    output_dir = tmp_path / "out"
    late_receipt = builder.tables["statement_transactions"].pop()
    runs = {
        "1": build_run_files(statement_transactions=[late_receipt]),
        "2": {"_manifest.json": ["{}"]},
    }
    builder.tables["delivery_records"] = delivery_records(**runs)
    clean_dir = builder.write(tmp_path / "clean")

    attempts = []

    def failing_marts(books, store):
        attempts.append(store)
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layers, "marts", failing_marts)
        builds.reconciliation_run(
            spark, clean_dir, stop_on_failure=True, output_dir=output_dir
        )
    assert len(attempts) == 1 + close.MAX_RETRIES

    (summary,) = collect_dicts(
        builds.reconciliation_run(
            spark, clean_dir, stop_on_failure=True, output_dir=output_dir
        )
    )
    assert [
        TableStore(spark, output_dir / stage).version
        for stage in ("staging", "matching", "marts")
    ] == [1, 1, 1]
    assert [
        str(value) for value in summary.values()
    ] == "1 1 220 2 3 0 2 20.15 20.15 0 True".split()
    (queue_csv,) = Path(
        TableStore(spark, output_dir / "report").folders("exception_queue")[0]
    ).glob("*.csv")
    assert queue_csv.read_text().startswith("exception_id,exception_code,")

    # A duplicate receipt for a payout produces no reconciliation exception, but the quality gate must detect it.
    run_dir = write_run(
        tmp_path / "3",
        build_run_files(
            statement_transactions=[late_receipt | {"bank_transaction_id": "b"}]
        ),
    )
    (tmp_path / "no extracts").mkdir()
    (rerun_summary,) = collect_dicts(
        close.close_from_files(spark, [run_dir], tmp_path / "no extracts", output_dir)
    )
    assert rerun_summary == summary | {
        "accepted_run_count": 2,
        "failed_check_count": 2,
        "is_published": False,
    }
    assert TableStore(spark, output_dir / "report").version == 1
    assert set(
        bag(TableStore(spark, output_dir / "gate")["findings"].select("record_key"))
    ) == {("settlements-0002",)}
    assert (
        export_stored_marts(spark, output_dir / "marts", tmp_path / "ungated")
        .first()
        .is_faithful
    )


def test_staging_fails_on_schema_mismatch_and_numeric_overflow(spark, tmp_path):
    builder = build_valid_sources()
    del builder.tables["products"]
    input_dir = Path(builder.write(tmp_path / "misshapen"))
    invoices = pq.read_table(input_dir / "invoices.parquet")
    mistyped = invoices.drop_columns("total_minor").append_column(
        "total_minor", invoices["total_minor"].cast("string")
    )
    pq.write_table(mistyped, input_dir / "invoices.parquet")
    with pytest.raises(
        SchemaError,
        match="products is missing; invoices.total_minor should be BIGINT but is STRING",
    ):
        builds.build_staging_layer(spark, input_dir)

    builder = build_valid_sources()
    builder.tables["invoices"][0]["total_minor"] = 10**18
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        builds.build_staging_layer(spark, builder.write(tmp_path / "oversized"))


def test_stop_on_failure_skips_publishing_when_data_test_fails(spark, tmp_path):
    builder = build_valid_sources()
    builder.tables["financial_events"][0]["amount_minor"] = -1
    with pytest.raises(DataTestError, match="financial_events fails amount_negative"):
        builds.build_staging_layer(
            spark,
            builder.write(tmp_path),
            stop_on_failure=True,
            output_dir=tmp_path / "out",
        )
    assert not TableStore(spark, tmp_path / "out")


@pytest.fixture(scope="module")
def sound_models(spark, tmp_path_factory):
    """Return valid models for a dataset with one overdue payout, keyed by their names in ``INVARIANTS``."""
    builder = build_valid_sources()
    builder.sale().item["financial_event_id"] = None
    books = Books.open(spark, builder.write(tmp_path_factory.mktemp("sound")))
    models = {name: books.staged(name) for name in invariants.STAGING_INVARIANTS}
    return models | {
        name: materialize(getattr(books, name))
        for name in INVARIANTS
        if name not in models
    }


# Maps each invariant to a column to overwrite and a SQL expression that violates the invariant.
INVARIANT_VIOLATIONS = {
    ("financial_events", "amount_negative"): ("event_amount", "-1"),
    ("financial_events", "sign_wrong"): ("signed_event_amount", "event_amount"),
    ("statement_transactions", "account_not_in_eur"): ("currency", "'USD'"),
    ("fx_rates", "rate_not_positive"): ("eur_per_unit", "0"),
    ("fx_rates", "eur_not_one"): ("units_per_eur", "2"),
    ("fx_rates", "derived_flag_wrong"): ("is_derived_rate", "false"),
    ("fx_rates", "orientations_disagree"): ("eur_per_unit", "units_per_eur"),
    ("events_with_fx", "future_rate_used"): (
        "reference_fx_rate_date",
        "event_date + 1",
    ),
    ("capture_lifecycle", "net_wrong"): ("net_capture_amount", "capture_amount"),
    ("capture_lifecycle", "net_eur_wrong"): (
        "net_capture_amount_eur",
        "capture_amount_eur",
    ),
    ("journal_entries", "balance_wrong"): ("journal_balance_difference_eur", "0.01"),
    ("payment_reconciliation", "invoice_difference_wrong"): (
        "capture_minus_invoice_amount",
        "0.01",
    ),
    ("payment_reconciliation", "outlier_flag_wrong"): ("is_fx_rate_outlier", "true"),
    ("payment_reconciliation", "ledger_flag_wrong"): (
        "ledger_debit_minus_expected_amount_eur",
        "0.02",
    ),
    ("payment_reconciliation", "balance_flag_wrong"): (
        "posted_journal_entry_count",
        "2",
    ),
    ("settlement_reconciliation", "total_flag_wrong"): (
        "fee_header_minus_items_amount",
        "-0.02",
    ),
    ("settlement_reconciliation", "bank_flag_wrong"): (
        "eligible_bank_receipt_count",
        "2",
    ),
    ("settlement_reconciliation", "ledger_flag_wrong"): (
        "is_ledger_amount_within_tolerance",
        "false",
    ),
    ("settlement_reconciliation", "balance_flag_wrong"): (
        "posted_journal_balance_difference_eur",
        "1",
    ),
    ("reconciliation_exceptions", "status_or_severity_wrong"): (
        "exception_status",
        "'PENDING'",
    ),
    ("reconciliation_exceptions", "age_wrong"): ("age_days", "age_days + 1"),
    ("reconciliation_exceptions", "not_dated_by_as_of"): (
        "business_date",
        "as_of_date + 1",
    ),
    ("reconciliation_exceptions", "code_unknown"): ("exception_code", "'OTHER'"),
    ("reconciliation_exceptions", "entity_type_unknown"): ("entity_type", "NULL"),
    ("reconciliation_exceptions", "exposure_negative"): ("exception_amount_eur", "-1"),
    ("finance_daily", "status_counts_wrong"): ("pending_capture_count", "1"),
    ("finance_daily", "status_amounts_wrong"): ("pending_capture_amount_eur", "1"),
    ("finance_daily", "rate_out_of_bounds"): ("amount_reconciliation_rate", "1.000001"),
    ("finance_daily", "rate_wrong"): ("amount_reconciliation_rate", "0.99"),
}


@pytest.mark.parametrize(
    ("model", "check"),
    [(model, check) for model in INVARIANTS for check in INVARIANTS[model]],
)
def test_invariant_passes_on_valid_model_and_detects_violation(
    sound_models, model, check
):
    df = sound_models[model]
    violation_condition = INVARIANTS[model][check]
    column, invalid_expr = INVARIANT_VIOLATIONS[model, check]
    assert df.filter(violation_condition).isEmpty()
    assert (
        not df.withColumn(column, F.expr(invalid_expr))
        .filter(violation_condition)
        .isEmpty()
    )


def test_finance_daily_allows_null_product_but_not_null_currency():
    assert list(invariants.not_null_checks("finance_daily")) == [
        "null_in:business_date",
        "null_in:currency",
    ]


def test_detects_stale_or_missing_fx_rates(sound_models):
    events_df = sound_models["events_with_fx"]
    rates_df = sound_models["fx_rates"]
    assert invariants.find_stale_rates(events_df, rates_df).isEmpty()
    for invalid_expr in ("reference_fx_rate_date - 7", "CAST(NULL AS DATE)"):
        stale_df = events_df.withColumn("reference_fx_rate_date", F.expr(invalid_expr))
        assert (
            invariants.find_stale_rates(stale_df, rates_df).count() == events_df.count()
        )


def test_mistyped_staged_amount_is_reported_and_included_in_totals(
    spark, tangled_dir, tmp_path
):
    items_df = Books.open(spark, tangled_dir).staged("settlement_items")
    wrong_types = {"fee_eur_amount": "DOUBLE", "psp_fx_rate": "DECIMAL(18,6)"}
    items_df = items_df.withColumns(
        {
            column: F.col(column).cast(data_type)
            for column, data_type in wrong_types.items()
        }
    )
    findings_df = find_mistyped_columns(spark, {"settlement_items": items_df}).filter(
        "contains(record_key, 'settlement_items')"
    )
    assert set(bag(findings_df)) == {
        ("staging", "wrong_type", f'["settlement_items","{column}"]', 1)
        for column in wrong_types
    }

    items_df.drop("transaction_amount").write.parquet(
        str(tmp_path / "settlement_items.parquet")
    )
    failed_df = layers.check_stored_staging(spark, tmp_path).filter(
        "NOT is_passed AND value_count IS NULL"
    )
    assert bag(failed_df.select("actual_type")) == {
        ("double",): 1,
        ("decimal(18,6)",): 1,
        (None,): 16,
    }
    assert ("fee_eur_amount",) in bag(
        amount_totals(items_df, "settlement_items").select("column_name")
    )


def test_close_cannot_commit_after_losing_lease(spark, tmp_path, monkeypatch):
    def load_with_lease_takeover(records, store, initial):
        (tmp_path / "out/_leases/0000000002").write_text("9999999999 another")
        store.commit()

    monkeypatch.setattr(close, "load_runs", load_with_lease_takeover)
    with pytest.raises(ConcurrentRunError, match="lost its lease"):
        builds.reconciliation_run(
            spark, SourceDataBuilder().write(tmp_path), output_dir=tmp_path / "out"
        )
    assert TableStore(spark, tmp_path / "out/warehouse").version == 0
