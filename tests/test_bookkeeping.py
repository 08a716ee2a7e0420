from datetime import UTC, date, datetime
from decimal import Decimal

from tests.scenarios import SourceDataBuilder, days
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout import Period
from tieout.operators.expected import pricing
from tieout.queries import expected
from tieout.sources.store import TableStore


def add_subscription(builder, key, started, cancelled=None, product=None):
    started_at, cancelled_at = (
        day and datetime.fromisoformat(day).replace(tzinfo=UTC)
        for day in (started, cancelled)
    )
    product_id = (product or builder.product)["product_id"]
    builder.add(
        "subscriptions",
        subscription_id=key,
        product_id=product_id,
        started_at=started_at,
        cancelled_at=cancelled_at,
    )


def test_billing_day_stays_clamped_after_short_month(spark, tmp_path):
    builder = SourceDataBuilder()
    yearly_product = builder.copy_of(
        "products", builder.product, billing_interval="YEAR"
    )
    weekly_product = builder.copy_of(
        "products", builder.product, billing_interval="WEEK"
    )
    add_subscription(builder, "new", "2028-01-31")
    add_subscription(builder, "old", "2023-01-31")
    add_subscription(builder, "autumn", "2027-10-31")
    add_subscription(builder, "leap", "2024-02-29", product=yearly_product)
    add_subscription(builder, "cancelled", "2027-12-10", cancelled="2028-02-10")
    add_subscription(builder, "future", "2029-01-01")
    add_subscription(builder, "unstarted", None)
    add_subscription(builder, "weekly", "2028-01-01", product=weekly_product)
    add_subscription(builder, "unknown", "2028-01-01", product={"product_id": "gone"})
    schedule_df = expected.billing_schedule(
        spark,
        builder.write(tmp_path),
        period=Period(date(2028, 1, 1), date(2028, 3, 31)),
        output_dir=tmp_path / "out",
    )
    invoice_dates = {}
    for row in collect_dicts(schedule_df.orderBy("invoice_date")):
        invoice_dates.setdefault(row["subscription_id"], []).append(
            f"{row['invoice_date']:%m-%d}"
        )
    assert invoice_dates == {
        "new": ["01-31", "02-29", "03-29"],
        "old": ["01-28", "02-28", "03-28"],
        "autumn": ["01-30", "02-29", "03-29"],
        "leap": ["02-28"],
        "cancelled": ["01-10", "02-10"],
    }
    assert collect_by_key(
        TableStore(spark, tmp_path / "out")["errors"], "subscription_id", "reason"
    ) == {
        "unstarted": "NO_START",
        "weekly": "UNKNOWN_INTERVAL",
        "unknown": "UNKNOWN_PRODUCT",
    }


def test_overlapping_billing_runs_do_not_duplicate_invoices(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.product["list_price_minor"] = 1050
    add_subscription(builder, "s", "2026-01-05")
    input_dir = builder.write(tmp_path)
    output_dir = tmp_path / "out"
    january = Period(date(2026, 1, 1), date(2026, 1, 31))
    expected.price_invoices(
        spark,
        input_dir,
        period=january,
        tax_rate=Decimal("0.21"),
        output_dir=output_dir,
    )
    invoices_df = expected.price_invoices(spark, input_dir, output_dir=output_dir)
    assert sorted(
        bag(invoices_df.select("invoice_id", "tax_minor", "total_minor")).elements()
    ) == [
        ("INV-s-2026-01-05", 221, 1271),
        ("INV-s-2026-02-05", 0, 1050),
        ("INV-s-2026-03-05", 0, 1050),
    ]


def test_non_positive_daily_net_is_carried_forward(spark):
    dates = [date(2026, 1, 1) + days(offset) for offset in range(7)]
    items_df = create_df(
        spark,
        [(dates[i], net, 0, net) for i, net in enumerate([-5, 3, 4, 1, 0, -2, 2])],
        "eligible_date DATE, settlement_gross_eur_minor BIGINT, fee_eur_minor BIGINT, settlement_net_eur_minor BIGINT",
    )
    batches_df = pricing.build_payout_batches(pricing.build_payout_calendar(items_df))
    assert set(
        bag(
            batches_df.select(
                "settlement_date",
                "first_eligible_date",
                "item_count",
                "net_payout_minor",
            )
        )
    ) == {
        (dates[2], dates[0], 3, 2),
        (dates[3], dates[3], 1, 1),
        (None, dates[4], 3, 0),
    }


def test_payouts_are_published_with_items_and_unsettled_balance(spark, tmp_path):
    builder = SourceDataBuilder()
    sale = builder.sale()
    builder.reversal(sale, 100)
    expected.batch_payouts(spark, builder.write(tmp_path), output_dir=tmp_path / "out")
    store = TableStore(spark, tmp_path / "out")
    assert collect_by_key(
        store["settlements"], "settlement_id", "net_payout_minor"
    ) == {"STL-2026-01-12": 954}
    assert collect_by_key(
        store["settlement_items"], "financial_event_id", "settlement_id"
    ) == {sale.event["financial_event_id"]: "STL-2026-01-12"}
    assert collect_by_key(store["errors"], "reason", "net_payout_minor") == {
        "NET_NOT_POSITIVE": -92
    }


def test_rerun_posts_only_new_events_and_reports_invalid_events(spark, tmp_path):
    builder = SourceDataBuilder()
    output_dir = tmp_path / "ledger"
    builder.sale()
    expected.post_event_journals(
        spark, builder.write(tmp_path / "first"), output_dir=output_dir
    )
    builder.sale()
    for override in (
        {"currency": "CHF"},
        {"event_at": None},
        {"amount_minor": None},
        {"event_type": None},
    ):
        builder.sale().event.update(override)
    lines_df = expected.post_event_journals(
        spark, builder.write(tmp_path / "second"), output_dir=output_dir
    )
    assert bag(
        lines_df.select("account_code", "debit_eur_minor", "credit_eur_minor")
    ) == {
        ("1200", 1016, 0): 2,
        ("4000", 0, 1016): 2,
    }
    reasons = collect_by_key(
        TableStore(spark, output_dir)["event_errors"], "financial_event_id", "reason"
    )
    assert [reasons[event_id] for event_id in sorted(reasons)] == [
        "NO_RATE",
        "NO_TIME",
        "NO_AMOUNT",
        "UNKNOWN_TYPE",
    ]
