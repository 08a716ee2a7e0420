"""Small synthetic cases with hand-computed expected results, covering nulls, ties and boundary values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.scenarios import SourceDataBuilder
from tests.support import bag
from tieout.queries import builds, exceptions, expected, insights, quality, reporting


def january(day):
    return date(2026, 1, day)


@pytest.fixture
def business():
    return SourceDataBuilder()


@pytest.fixture
def result(spark, business, tmp_path):
    """Return a helper that runs a query on the test data and formats the selected columns as sorted row strings."""

    def run_query(query, *columns, where="true"):
        df = (
            query(spark, business.write(tmp_path))
            .filter(where)
            .selectExpr(*(columns or "*"))
        )
        return sorted(" ".join(map(str, row)) for row in bag(df).elements())

    return run_query


def test_billing_consistency(business, result):
    sales = [business.sale() for _ in range(9)]
    sales[0].invoice["tax_minor"] = 1
    sales[1].attempt["status"] = "DECLINED"
    business.copy_of("payment_attempts", sales[2].attempt)
    sales[3].invoice["invoice_status"] = "UNCOLLECTIBLE"
    sales[4].attempt.update(amount_minor=None, currency="usd")
    sales[5].invoice["tax_minor"] = sales[5].invoice["total_minor"] = None
    sales[6].event["payment_attempt_id"] = None
    business.reversal(sales[7], 0).event.update(currency="GBP", invoice_id=None)
    business.reversal(business.reversal(sales[8], 1), 1, "CHARGEBACK").event.update(
        currency="GBP", amount_minor=None
    )
    assert result(quality.billing_consistency, "* EXCEPT (table_name)") == [
        "financial_events-0001 ATTEMPT_STATUS DECLINED SUCCEEDED",
        "financial_events-0004 CAPTURE_AMOUNT 1099 None",
        "financial_events-0004 CAPTURE_CURRENCY USD usd",
        "financial_events-0006 ATTEMPT_STATUS None SUCCEEDED",
        "financial_events-0009 REVERSAL_AMOUNT 0 None",
        "financial_events-0009 REVERSAL_CURRENCY GBP USD",
        "financial_events-0009 REVERSAL_INVOICE None invoices-0007",
        "financial_events-0011 PARENT_TYPE REFUND CAPTURE",
        "financial_events-0011 REVERSAL_AMOUNT None None",
        "invoices-0000 INVOICE_TOTAL 1099 1100",
        "invoices-0001 SUCCESS_COUNT 0 1",
        "invoices-0002 SUCCESS_COUNT 2 1",
        "invoices-0003 SUCCESS_COUNT 1 0",
        "payment_attempts-0006 CAPTURE_COUNT 0 1",
        "payment_attempts-0009 CAPTURE_COUNT 0 1",
    ]


def test_clearing_balance_proof(business, result):
    business.sale(43_000, "PLN")
    in_transit = business.sale(1000, "EUR", january(31))
    for line in in_transit.payout_lines:
        line["posting_date"] = date(2026, 2, 2)
    misposted, overstated, undated = (
        business.sale(cents, "EUR") for cents in (2000, 3000, 4000)
    )
    misposted.event_lines[0]["debit_eur_minor"] = None
    overstated.payout["gross_amount_minor"] = 3001
    undated.event["event_at"] = None
    assert result(insights.clearing_balance_proof) == [
        "EVENT_POSTING_GAP financial_events-0002 -20.00",
        "HEADER_GAP settlements-0003 -0.01",
        "IN_TRANSIT financial_events-0001 10.00",
        "PAYOUT_POSTING_GAP settlements-0003 0.01",
        "UNMATCHED_ITEM settlement_items-0004 -40.00",
        "UNMATCHED_POSTING journal_lines-0020 40.00",
        "VALUATION_GAP financial_events-0000 0.30",
    ]


def test_check_staged_types(business, result):
    business.reversal(business.sale(1000, "EUR"), 250)
    business.product["list_price_minor"] = None
    column_checks = result(
        builds.check_staged_types, "* EXCEPT (table_name, expected_type)"
    )
    assert len(column_checks) == 20 and all("True" in check for check in column_checks)
    assert {
        "list_price_amount decimal(18,2) True 0 None None",
        "signed_event_amount decimal(18,2) True 2 -2.50000000 10.00000000",
        "units_per_eur decimal(18,8) True 275 0.86000000 10.90000000",
    } < set(column_checks)


def test_correcting_journals(business, result):
    _, draft, duplicated, wrong_fee, misposted = (
        business.sale(1000, "EUR") for _ in range(5)
    )
    draft.event_lines[0]["journal_status"] = "DRAFT"
    legs = ("1200", 1000, 0), ("4000", None, 1000)
    business.post(
        "FINANCIAL_EVENT", duplicated.event["financial_event_id"], january(11), *legs
    )
    wrong_fee.payout_lines[1]["debit_eur_minor"] = 60
    misposted.event_lines[1]["account_code"] = None
    assert result(expected.correcting_journals, "* EXCEPT (source_reference_type)") == [
        "financial_events-0001 1200 1000 0 1000 0",
        "financial_events-0001 4000 -1000 0 0 1000",
        "financial_events-0002 1200 1000 2000 0 1000",
        "financial_events-0002 4000 -1000 -2000 1000 0",
        "financial_events-0004 4000 -1000 0 0 1000",
        "financial_events-0004 None 0 -1000 1000 0",
        "settlements-0003 6100 59 60 0 1",
    ]


def test_exception_cases(business, result):
    first, second, isolated, pending = (
        business.sale(cents, "EUR", january(28)) for cents in (1000, 2000, 4000, 8000)
    )
    second.item["settlement_id"] = first.payout["settlement_id"]
    for sale in (first, second, isolated):
        sale.event_lines[0]["journal_status"] = "DRAFT"
    pending.receipt["status"] = "PENDING"
    shared_case = "MISSING_LEDGER_POSTING:FINANCIAL_EVENT:financial_events-0000 3 50.00"
    assert result(
        exceptions.exception_cases,
        "substring_index(exception_id, ':', -1)",
        "* EXCEPT (exception_id)",
    ) == [
        f"financial_events-0000 {shared_case}",
        f"financial_events-0001 {shared_case}",
        "financial_events-0002 MISSING_LEDGER_POSTING:FINANCIAL_EVENT:financial_events-0002 1 40.00",
        f"settlements-0000 {shared_case}",
        "settlements-0001 SETTLEMENT_TOTAL_MISMATCH:SETTLEMENT:settlements-0001 1 20.00",
    ]


def test_bank_match_suggestions(business, result):
    for key, net, reference in (
        ("both", 100, "R-1"),
        ("tie", 200, None),
        ("late", 300, "--"),
        ("banked", 400, "R-4"),
    ):
        values = {
            "net_payout_minor": net,
            "bank_reference": reference,
            "settlement_date": january(10),
        }
        business.add("settlements", settlement_id=key, status="PAID", **values)
    credits = [
        (100, 10, None),
        (100, 12, "r 1"),
        (200, 12, "x"),
        (200, 12, None),
        (300, 13, "?"),
        (300, 10, "R-4"),
    ]
    for cents, day, reference in credits:
        business.credit(cents, january(day), reference)
    business.credit(7, None, "r1")
    assert result(insights.bank_match_suggestions) == [
        "both 3 statement_transactions-0001 REFERENCE",
        "late 0 None None",
        "tie 2 statement_transactions-0002 AMOUNT_DATE",
    ]


def test_monetary_unit_sample(business, result):
    # The total is 400.00, so the sampling points fall at 1.00, 3.00, 5.00 and so on.
    for cents in (99, 1, 199, 39_701, 0):
        business.sale(cents, "EUR")
    business.sale(500, "EUR", date(2026, 2, 1))
    business.sale(500, "CHF")
    assert result(insights.monetary_unit_sample, "* EXCEPT (event_at)") == [
        "financial_events-0001 0.01 1.00 1",
        "financial_events-0003 397.01 400.00 199",
    ]


def test_check_required_values(business, result):
    business.sale().invoice.update(customer_id=None, currency="")
    business.sale().payout["bank_reference"] = None
    assert result(quality.check_required_values, where="NOT is_passed") == [
        "invoices customer_id 2 1 False"
    ]


def test_check_accepted_values(business, result):
    for currency in ("usd", "usd", "USD ", None):
        business.sale().invoice["currency"] = currency
    business.add(
        "fx_rates", rate_date=january(2), currency="EUR", units_per_eur=Decimal(1)
    )
    assert result(quality.check_accepted_values) == [
        "fx_rates currency EUR 1",
        "invoices currency USD  1",
        "invoices currency usd 2",
    ]


def test_check_duplicate_keys(business, result):
    for reference in ("R", "R", "r", None, None):
        business.sale().payout["bank_reference"] = reference
    business.add(
        "fx_rates", rate_date=january(2), currency="USD", units_per_eur=Decimal(2)
    )
    assert result(quality.check_duplicate_keys) == [
        "fx_rates rate_date,currency 2026-01-02,USD 2",
        "settlements bank_reference R 2",
    ]


def test_source_freshness(business, result):
    ages = {
        "payment_attempts": 21_600,
        "financial_events": 21_601,
        "settlements": 43_200,
        "settlement_items": 43_201,
    }
    for table_name, seconds in ages.items():
        business.add(
            table_name,
            _loaded_at=datetime(2026, 2, 10, 12, tzinfo=UTC)
            - timedelta(seconds=seconds),
        )
    row_filter = "warn_hours = 6 OR table_name = 'invoices'"
    assert result(
        quality.source_freshness,
        "table_name",
        "age_seconds",
        "freshness",
        where=row_filter,
    ) == [
        "financial_events 21601 WARN",
        "invoices None ERROR",
        "payment_attempts 21600 PASS",
        "settlement_items 43201 ERROR",
        "settlements 43200 WARN",
    ]


def test_orphan_records(business, result):
    sale = business.sale()
    business.reversal(business.reversal(sale, 5), 5)
    sale.attempt["invoice_id"] = None
    sale.event_lines[0]["source_reference_type"] = "SETTLEMENT"
    business.credit(1, january(1), "unknown")
    business.credit(1, january(1), "not booked")["status"] = "PENDING"
    assert result(quality.orphan_records, "* EXCEPT (table_name)") == [
        "financial_events-0002 original_capture_id financial_events-0001",
        "journal_lines-0000 source_reference financial_events-0000",
        "payment_attempts-0000 invoice_id None",
        "statement_transactions-0003 payment_reference unknown",
    ]


def test_ambiguous_matches(business, result):
    split = business.sale()
    duplicated = business.sale()
    business.copy_of("settlement_items", split.item, settlement_id="other")
    business.copy_of("settlement_items", duplicated.item, settlement_id=None)
    business.copy_of("statement_transactions", split.receipt)
    business.copy_of("statement_transactions", duplicated.receipt, direction="DEBIT")
    business.post(
        "SETTLEMENT", duplicated.payout["settlement_id"], january(3), ("1100", 1, 0)
    )
    assert result(
        quality.ambiguous_matches,
        "entity_id",
        "finding",
        "match_count",
        "last_match_id",
    ) == [
        "financial_events-0000 SEVERAL_ITEMS 2 settlement_items-0002",
        "financial_events-0000 SEVERAL_SETTLEMENTS 2 settlements-0000",
        "financial_events-0001 SEVERAL_ITEMS 2 settlement_items-0003",
        "settlements-0000 SEVERAL_RECEIPTS 2 statement_transactions-0002",
        "settlements-0001 SEVERAL_POSTINGS 2 entry-0010",
    ]


def test_top_open_exposures(business, result):
    for key, cents, day in (
        ("a", 500, 9),
        ("B", 500, 9),
        ("c", 500, 8),
        ("d", None, 1),
    ):
        business.add(
            "invoices", invoice_id=key, total_minor=cents, invoice_date=january(day)
        )
    for _ in range(18):
        business.add("invoices", total_minor=1, invoice_date=january(31))
    for invoice in business.tables["invoices"]:
        invoice.update(invoice_status="PAID", currency="EUR")
    columns = (
        "rank_no",
        "substring_index(exception_id, ':', -1)",
        "open_days",
        "code_amount_eur",
    )
    assert result(
        exceptions.top_open_exposures, *columns, where="rank_no NOT BETWEEN 4 AND 19"
    ) == [
        "1 c 23 15.18",
        "2 B 22 15.18",
        "20 invoices-0020 0 15.18",
        "3 a 22 15.18",
    ]


def test_kpi_rollup(business, result):
    business.sale(1000, "EUR", date(2025, 12, 31))
    business.sale(1000, "EUR")
    business.sale(1000, "EUR").invoice["product_id"] = "unknown"
    columns = (
        "rollup_level",
        "month_start",
        "product_family",
        "below_full_rate_count",
        "amount_reconciliation_rate",
    )
    assert result(
        reporting.kpi_rollup, *columns, where="rollup_level != 'MONTH_FAMILY'"
    ) == [
        "FAMILY None None 1 0.000000",
        "FAMILY None PRIVACY 0 1.000000",
        "MONTH 2025-12-01 None 0 1.000000",
        "MONTH 2026-01-01 None 1 0.500000",
        "TOTAL None None 1 0.666667",
    ]


def test_billing_completeness(business, result):
    _, wrong_date, billed_twice, null_price = (
        business.sale(day=january(31)) for _ in range(4)
    )
    wrong_date.invoice["invoice_date"] = january(1)
    business.copy_of("invoices", billed_twice.invoice, subtotal_minor=1)
    null_price.invoice["subtotal_minor"] = None
    assert result(expected.billing_completeness) == [
        "subscriptions-0001 2026-01-01 NOT_SCHEDULED 1 1099 None",
        "subscriptions-0001 2026-01-31 NOT_BILLED 0 None 1099",
        "subscriptions-0002 2026-01-31 BILLED_TWICE 2 1100 1099",
        "subscriptions-0003 2026-01-31 WRONG_PRICE 1 None 1099",
    ]


def test_provider_fee_audit(business, result):
    # 2.9% of 5.00 is 14.5 cents, and half of 10.01 is 500.5 cents; both round away from zero.
    valid, rounded_down, missing_rate = (business.sale(500, "EUR") for _ in range(3))
    rounded_down.item["fee_eur_minor"] = 44
    missing_rate.item["psp_fx_rate"] = None
    business.reversal(valid, 1001).item["psp_fx_rate"] = Decimal("0.5")
    assert result(
        expected.provider_fee_audit, "* EXCEPT (settlement_id, financial_event_id)"
    ) == [
        "settlement_items-0001 500 45 0 -1 -1",
        "settlement_items-0002 None 45 None 0 0",
        "settlement_items-0003 -501 0 -500 0 0",
    ]


def test_expected_receipts_and_payout_journals(business, result):
    columns = "settlement_id status settlement_date gross_amount_minor fee_amount_minor net_payout_minor".split()
    payouts = (
        ("a", "PAID", january(31), 9, 0, -1),
        ("b", "paid", january(1), 9, 1, 8),
        ("c", "PAID", None, 9, 1, 8),
    )
    for values in payouts:
        business.add("settlements", **dict(zip(columns, values)))
    receipts = result(
        expected.expected_bank_receipts,
        "settlement_id",
        "booking_date",
        "amount_minor",
        "status",
    )
    assert receipts == ["a 2026-02-01 -1 BOOKED", "c None 8 BOOKED"]
    journal_columns = (
        "source_reference",
        "posting_date",
        "account_name",
        "debit_eur_minor",
        "credit_eur_minor",
    )
    assert result(expected.post_settlement_journals, *journal_columns) == [
        "a 2026-02-01 BANK -1 0",
        "a 2026-02-01 PSP_CLEARING 0 9",
        "b 2026-01-02 BANK 8 0",
        "b 2026-01-02 PAYMENT_PROCESSING_FEES 1 0",
        "b 2026-01-02 PSP_CLEARING 0 9",
    ]


def test_invoice_to_cash_trace(business, result):
    _, banked, settled, captured, attempted = (business.sale() for _ in range(5))
    banked.payout_lines[0]["journal_status"] = "DRAFT"
    banked.receipt["booking_date"] = january(9)
    business.copy_of("statement_transactions", settled.receipt)
    captured.item["settlement_id"] = "unknown"
    attempted.event["event_type"] = "capture"
    business.add("invoices")
    assert result(insights.invoice_to_cash_trace) == [
        "invoices-0000 POSTED 1 2026-01-13 3",
        "invoices-0001 BANKED 1 2026-01-09 -1",
        "invoices-0002 SETTLED 1 None None",
        "invoices-0003 CAPTURED 1 None None",
        "invoices-0004 ATTEMPTED 0 None None",
        "invoices-0005 ISSUED 0 None None",
    ]


def test_unsettled_backlog_history(business, result):
    late_settled = business.sale(100, "EUR", january(10), payout_days=7)
    business.copy_of("settlement_items", late_settled.item)
    business.reversal(late_settled, 30, day=january(15))
    business.sale(100, "EUR", january(20), payout_days=0)
    business.sale(100, None, january(31)).payout["settlement_date"] = None
    assert result(
        insights.unsettled_backlog_history, where="backlog_date >= '2026-01-14'"
    ) == [
        "2026-01-14 EUR 1 0 1.00 0.00",
        "2026-01-15 EUR 2 0 0.70 0.00",
        "2026-01-16 EUR 1 1 -0.30 1.00",
        "2026-01-31 None 1 0 0.00 0.00",
    ]


def test_trial_balance_daily(business, result):
    business.post(
        None, None, january(1), ("1100", 500, None), ("1100", None, 120), (None, 0, 7)
    )
    business.post(None, None, january(9), ("1100", 0, 400), ("1100", 9, 0))[1][
        "journal_status"
    ] = "DRAFT"
    business.post(None, None, None, ("1100", 9, 0))
    assert result(insights.trial_balance_daily) == [
        "1100 2026-01-01 2 0.00 5.00 1.20 3.80",
        "1100 2026-01-09 1 3.80 0.00 4.00 -0.20",
        "None 2026-01-01 1 0.00 0.00 0.07 -0.07",
    ]


def test_fx_spread_cost(business, result):
    # 430.00 PLN converts to 100.00 EUR. The provider pays 0.3% less and charges 2.9% of that plus 30 cents.
    business.reversal(business.sale(43_000, "PLN"), 100)
    business.copy_of("settlement_items", business.sale(43_000, "PLN").item)
    business.sale(0, "EUR")
    assert result(insights.fx_spread_cost) == [
        "2026-01-01 EUR 1 0.00 0.00 0.30 0.00 None",
        "2026-01-01 PLN 1 100.00 99.70 3.19 0.30 349.00",
    ]


def test_fx_spread_anomalies(business, result):
    # The lower median of the eight variance ratios is 0, and their median absolute deviation is 0.001.
    for rate in (
        "0.995",
        "0.999",
        "1",
        "1",
        "1.001",
        "1.00500001",
        "1.03",
        "1.03000001",
    ):
        business.sale(100, "EUR").item["psp_fx_rate"] = Decimal(rate)
    columns = (
        "psp_fx_rate_variance_ratio",
        "median_ratio = 0",
        "deviation_ratio",
        "is_fx_rate_outlier",
    )
    assert result(insights.fx_spread_anomalies, *columns) == [
        "0.00500001 True 0.00100000 False",
        "0.03000000 True 0.00100000 False",
        "0.03000001 True 0.00100000 True",
    ]
