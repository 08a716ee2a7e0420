"""Boundary tests for the reconciliation controls. Each case applies one change to a valid sale."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.scenarios import SourceDataBuilder, days
from tests.support import collect_by_key, collect_dicts
from tieout import Books, Policy
from tieout.operators.controls import EXCEPTION_CODES

OPEN, PENDING = "OPEN_BREAK", "PENDING"


def override_fields(record_name, sale_kwargs=None, **overrides):
    def build(business):
        sale = business.sale(**sale_kwargs or {})
        getattr(sale, record_name).update(overrides)
        return sale

    return build


def offset_amounts(cents, *field_paths):
    """Return a case builder that adds `cents` to each field, given as (record name, optional line index, column)."""

    def build(business):
        sale = business.sale()
        for record_name, *line_index, column in field_paths:
            row = getattr(sale, record_name)
            (row[line_index[0]] if line_index else row)[column] += cents
        return sale

    return build


def override_lines(record_name, num_lines=3, **overrides):
    def build(business):
        sale = business.sale()
        for line in getattr(sale, record_name)[:num_lines]:
            line.update(overrides)
        return sale

    return build


def add_reversals(*amounts, event_type="REFUND", **overrides):
    def build(business):
        sale = business.sale()
        for cents in amounts:
            business.reversal(sale, cents, event_type).event.update(overrides)
        return sale

    return build


def duplicate_row(table_name, record_name, **overrides):
    def build(business):
        sale = business.sale()
        rows = getattr(sale, record_name)
        for row in rows if isinstance(rows, list) else [rows]:
            business.copy_of(table_name, row, **overrides)
        return sale

    return build


def captured_twice(business):
    sale = business.sale()
    duplicate_sale = business.sale()
    duplicate_sale.event["invoice_id"] = duplicate_sale.attempt["invoice_id"] = (
        sale.invoice["invoice_id"]
    )
    duplicate_sale.invoice["invoice_status"] = "VOID"
    return sale


EVENT_LEGS = (
    ("event_lines", 0, "debit_eur_minor"),
    ("event_lines", 1, "credit_eur_minor"),
)
PAYOUT_LEGS = (
    ("payout_lines", 0, "debit_eur_minor"),
    ("payout_lines", 2, "credit_eur_minor"),
)
UNBALANCED_LEDGER_EXCEPTIONS = {
    "LEDGER_AMOUNT_MISMATCH": OPEN,
    "UNBALANCED_JOURNAL": OPEN,
}
EUR_SALE_KWARGS = {"cents": 1000, "currency": "EUR"}

# Case name -> (build function, expected status by exception code, expected capture status).
CASES = {
    "sound": (override_fields("invoice"), {}, "RECONCILED"),
    "invoice a cent off": (
        offset_amounts(1, ("invoice", "total_minor")),
        {"CAPTURE_AMOUNT_MISMATCH": OPEN},
        OPEN,
    ),
    "invoice in another currency": (
        override_fields("invoice", currency="GBP"),
        {"CAPTURE_AMOUNT_MISMATCH": OPEN},
        OPEN,
    ),
    "capture of no invoice": (
        override_fields("event", invoice_id="gone"),
        {"MISSING_CAPTURE": OPEN},
        "RECONCILED",
    ),
    "captured twice": (captured_twice, {"DUPLICATE_CAPTURE": OPEN}, OPEN),
    "unknown product": (
        override_fields("invoice", product_id="gone"),
        {"UNMAPPED_PRODUCT": OPEN},
        OPEN,
    ),
    "no product": (override_fields("invoice", product_id=None), {}, "RECONCILED"),
    "refunded in full": (add_reversals(1000, 99), {}, "RECONCILED"),
    "refunded a cent more": (add_reversals(1000, 100), {"OVER_REFUND": OPEN}, OPEN),
    "charged back more": (
        add_reversals(2000, event_type="CHARGEBACK"),
        {},
        "RECONCILED",
    ),
    "orphan refund": (
        add_reversals(1, original_capture_id=None),
        {"INVALID_REFUND": OPEN},
        "RECONCILED",
    ),
    "orphan chargeback": (
        add_reversals(1, event_type="CHARGEBACK", original_capture_id="gone"),
        {},
        "RECONCILED",
    ),
    "unvalued refund": (
        add_reversals(1, currency="CHF"),
        {"MISSING_FX_RATE": OPEN},
        OPEN,
    ),
    "unsettled for 5 days": (
        override_fields("item", {"day": date(2026, 1, 26)}, financial_event_id=None),
        {"MISSING_SETTLEMENT": PENDING},
        PENDING,
    ),
    "unsettled for 6 days": (
        override_fields("item", {"day": date(2026, 1, 25)}, financial_event_id=None),
        {"MISSING_SETTLEMENT": OPEN},
        OPEN,
    ),
    "unsettled in the future": (
        override_fields("item", {"day": date(2026, 2, 1)}, financial_event_id=None),
        {},
        "RECONCILED",
    ),
    "settled after 5 days": (
        override_fields("item", {"payout_days": 5}),
        {},
        "RECONCILED",
    ),
    "settled after 6 days": (
        override_fields("item", {"payout_days": 6}),
        {"LATE_SETTLEMENT": "RESOLVED"},
        "RECONCILED",
    ),
    "settled after the as-of date": (
        override_fields("item", {"payout_days": 22}),
        {},
        "RECONCILED",
    ),
    "item a cent off": (
        offset_amounts(1, ("item", "settlement_gross_eur_minor")),
        {},
        "RECONCILED",
    ),
    "item two cents off": (
        offset_amounts(2, ("item", "fee_eur_minor")),
        {"SETTLEMENT_TOTAL_MISMATCH": OPEN},
        OPEN,
    ),
    "receipt a cent off": (
        offset_amounts(-1, ("receipt", "amount_minor")),
        {},
        "RECONCILED",
    ),
    "receipt two cents off": (
        offset_amounts(-2, ("receipt", "amount_minor")),
        {"BANK_AMOUNT_MISMATCH": OPEN},
        OPEN,
    ),
    "unbanked for 2 days": (
        override_fields("receipt", {"day": date(2026, 1, 27)}, status="PENDING"),
        {"MISSING_BANK_RECEIPT": PENDING},
        PENDING,
    ),
    "unbanked for 3 days": (
        override_fields("receipt", {"day": date(2026, 1, 26)}, direction="DEBIT"),
        {"MISSING_BANK_RECEIPT": OPEN},
        OPEN,
    ),
    "two receipts": (
        duplicate_row("statement_transactions", "receipt", amount_minor=1),
        {},
        "RECONCILED",
    ),
    "posted twice": (
        duplicate_row("journal_lines", "event_lines", journal_entry_id="again"),
        {},
        "RECONCILED",
    ),
    "entry a cent off": (offset_amounts(1, *EVENT_LEGS), {}, "RECONCILED"),
    "entry two cents off": (
        offset_amounts(2, *EVENT_LEGS),
        {"LEDGER_AMOUNT_MISMATCH": OPEN},
        OPEN,
    ),
    "debit off": (
        offset_amounts(100, EVENT_LEGS[0]),
        UNBALANCED_LEDGER_EXCEPTIONS,
        OPEN,
    ),
    "entry in draft": (
        override_lines("event_lines", journal_status="DRAFT"),
        {"MISSING_LEDGER_POSTING": OPEN},
        OPEN,
    ),
    "mixed status": (
        override_lines("event_lines", 1, journal_status="DRAFT"),
        {"MISSING_LEDGER_POSTING": OPEN},
        OPEN,
    ),
    "one status missing": (
        override_lines("event_lines", 1, journal_status=None),
        {},
        "RECONCILED",
    ),
    "payout not posted": (
        override_lines("payout_lines", source_reference="x"),
        {"MISSING_LEDGER_POSTING": OPEN},
        OPEN,
    ),
    "payout entry inflated": (
        offset_amounts(2, *PAYOUT_LEGS),
        {"LEDGER_AMOUNT_MISMATCH": OPEN},
        OPEN,
    ),
    "payout credit off": (
        offset_amounts(2, PAYOUT_LEGS[1]),
        UNBALANCED_LEDGER_EXCEPTIONS,
        OPEN,
    ),
    "rate at the limit": (
        override_fields("item", EUR_SALE_KWARGS, psp_fx_rate=Decimal("1.03")),
        {},
        "RECONCILED",
    ),
    "rate too low": (
        override_fields("item", EUR_SALE_KWARGS, psp_fx_rate=Decimal("0.96999999")),
        {"FX_RATE_OUTLIER": OPEN},
        OPEN,
    ),
    "EUR before any rate": (
        override_fields("item", EUR_SALE_KWARGS | {"day": date(2025, 11, 30)}),
        {"MISSING_FX_RATE": OPEN},
        OPEN,
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Reconcile all cases in a single run and return the exceptions and capture status for each case."""
    builder = SourceDataBuilder()

    def get_entity_ids():
        id_columns = {
            "invoices": "invoice_id",
            "financial_events": "financial_event_id",
            "settlements": "settlement_id",
        }
        return {
            row[id_column]
            for table_name, id_column in id_columns.items()
            for row in builder.tables[table_name]
        }

    ids_by_case = {}
    for name, (build, _, _) in CASES.items():
        existing_ids = get_entity_ids()
        ids_by_case[name] = (
            build(builder).event["financial_event_id"],
            get_entity_ids() - existing_ids,
        )
    books = Books.open(spark, builder.write(tmp_path_factory.mktemp("cases")))
    exceptions = collect_dicts(books.queue)
    statuses = collect_by_key(
        books.capture_status, "capture_id", "capture_reconciliation_status"
    )
    return {
        name: (
            [row for row in exceptions if row["entity_id"] in entity_ids],
            statuses[capture_id],
        )
        for name, (capture_id, entity_ids) in ids_by_case.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_case_produces_expected_exceptions_and_capture_status(outcomes, name):
    exceptions, capture_status = outcomes[name]
    _, expected_codes, expected_status = CASES[name]
    assert sorted(
        (row["exception_code"], row["exception_status"]) for row in exceptions
    ) == sorted(expected_codes.items())
    assert capture_status == expected_status


def test_cases_cover_all_exception_codes():
    assert len(EXCEPTION_CODES) == 16
    assert {code for _, codes, _ in CASES.values() for code in codes} == set(
        EXCEPTION_CODES
    )


def test_currency_mismatch_has_null_exception_amount(outcomes):
    (row,), _ = outcomes["invoice in another currency"]
    assert (row["exception_amount_eur"], row["observed_amount_eur"]) == (
        None,
        Decimal("10.16"),
    )


def test_weekend_sale_matches_hand_calculated_values(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.sale(1099, "USD", date(2026, 1, 10))
    Books.open(spark, builder.write(tmp_path)).create_views("payment_reconciliation")
    (fact_row,) = collect_dicts(spark.sql("SELECT * FROM payment_reconciliation"))
    expected = {
        "reference_fx_rate_date": date(2026, 1, 9),
        "reference_fx_rate": Decimal("0.92485"),
        "capture_amount_eur": Decimal("10.16"),
        "psp_fx_rate": Decimal("0.92207545"),
        "psp_fx_rate_variance_ratio": Decimal("-0.003"),
        "settlement_net_eur_amount": Decimal("9.54"),
        "is_ledger_amount_within_tolerance": True,
    }
    assert {column: fact_row[column] for column in expected} == expected


def test_business_dates_ignore_session_time_zone(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.sale().event["event_at"] = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    books = Books.open(spark, builder.write(tmp_path))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert books.events_with_fx.first().event_date == date(1970, 1, 1) - days(1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_policy_rejects_float_and_negative_thresholds():
    with pytest.raises(TypeError):
        Policy(amount_tolerance=0.01)
    with pytest.raises(ValueError):
        Policy(bank_days=-1)
