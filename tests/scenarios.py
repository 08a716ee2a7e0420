"""Synthetic test data for a small subscription business. All names and figures are fictional."""

import random
from datetime import UTC, date, datetime, time, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from tests.support import RECEIVED_AT, delivery_records, build_run_files, write_tables
from tieout.accounts import ACCOUNT_NAMES, EVENT_POSTINGS
from tieout.sources.catalog import INCREMENTAL_TABLES, SCHEMAS, TABLES

LOADED_AT = datetime(2026, 2, 10, 4, tzinfo=UTC)
FIRST_RATE_DATE = date(2025, 12, 1)
UNITS_PER_EUR = {
    "USD": Decimal("1.08125642"),
    "GBP": Decimal("0.86"),
    "PLN": Decimal("4.3"),
    "SEK": Decimal("10.9"),
}


def round_half_up(value, places=0):
    return Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def days(count):
    return timedelta(days=count)


class SourceDataBuilder:
    """Build source tables as lists of dicts. Rows added by :meth:`sale` and :meth:`reversal` reconcile to the cent."""

    def __init__(self):
        self.tables = {table_name: [] for table_name in SCHEMAS}
        for offset in range(75):
            if (day := FIRST_RATE_DATE + days(offset)).weekday() < 5:
                for currency, units in UNITS_PER_EUR.items():
                    self.add(
                        "fx_rates",
                        rate_date=day,
                        currency=currency,
                        units_per_eur=units,
                    )
        self.product = self.add(
            "products",
            product_name='Shield, "monthly"\nplan \\ ',
            product_family="PRIVACY",
            billing_interval="MONTH",
            list_price_minor=1099,
            currency="USD",
            is_active=True,
        )

    def add(self, table_name, **values):
        table = TABLES[table_name]
        row = {
            column: LOADED_AT
            for column in ("created_at", "updated_at")
            if column in table.columns
        }
        row[table.key_columns[0]] = f"{table_name}-{len(self.tables[table_name]):04d}"
        row |= {"_loaded_at": LOADED_AT, "_batch_id": "INGEST-FIRST"} | values
        self.tables[table_name].append(dict.fromkeys(table.stored_columns) | row)
        return self.tables[table_name][-1]

    def post(self, reference_type, reference, day, *legs):
        entry_id = f"entry-{len(self.tables['journal_lines']):04d}"
        return [
            self.add(
                "journal_lines",
                journal_entry_id=entry_id,
                posting_date=day,
                account_code=account,
                account_name=ACCOUNT_NAMES.get(account),
                debit_eur_minor=debit,
                credit_eur_minor=credit,
                source_system="PSP",
                source_reference_type=reference_type,
                source_reference=reference,
                journal_status="POSTED",
            )
            for account, debit, credit in legs
        ]

    def sale(self, cents=1099, currency="USD", day=date(2026, 1, 10), payout_days=2):
        """Add a paid invoice with its capture, single-item payout, bank receipt and journal entries."""
        started_at = datetime.combine(day, time(12), UTC)
        foreign_keys = {
            "customer_id": f"customer-{cents % 7}",
            "product_id": self.product["product_id"],
        }
        subscription = self.add(
            "subscriptions",
            subscription_status="ACTIVE",
            started_at=started_at,
            **foreign_keys,
        )
        invoice = self.add(
            "invoices",
            subscription_id=subscription["subscription_id"],
            invoice_date=day,
            due_date=day,
            currency=currency,
            subtotal_minor=cents,
            tax_minor=0,
            total_minor=cents,
            invoice_status="PAID",
            **foreign_keys,
        )
        payment = {
            "invoice_id": invoice["invoice_id"],
            "currency": currency,
            "amount_minor": cents,
        }
        attempt = self.add(
            "payment_attempts",
            provider_customer_id="payer",
            attempted_at=started_at,
            payment_method_type="CARD",
            status="SUCCEEDED",
            **payment,
        )
        capture = self._settle(
            "CAPTURE",
            day,
            payout_days,
            payment_attempt_id=attempt["payment_attempt_id"],
            **payment,
        )
        return SimpleNamespace(
            subscription=subscription, invoice=invoice, attempt=attempt, **vars(capture)
        )

    def reversal(self, parent, cents, event_type="REFUND", day=date(2026, 1, 15)):
        """Add a refund or chargeback of ``parent``'s event with its payout, bank receipt and journal entries."""
        return self._settle(
            event_type,
            day,
            2,
            invoice_id=parent.event["invoice_id"],
            original_capture_id=parent.event["financial_event_id"],
            currency=parent.event["currency"],
            amount_minor=cents,
        )

    def _settle(self, event_type, day, payout_days, **values):
        event = self.add(
            "financial_events",
            event_type=event_type,
            event_at=datetime.combine(day, time(23, 30), UTC),
            provider_transaction_id=f"ptx-{len(self.tables['financial_events'])}",
            **values,
        )
        cents = event["amount_minor"]
        currency = event["currency"]
        reference_rate = round_half_up(1 / UNITS_PER_EUR.get(currency, Decimal(1)), 8)
        provider_rate = (
            reference_rate
            if currency == "EUR"
            else round_half_up(reference_rate * Decimal("0.997"), 8)
        )
        gross = int(round_half_up(cents * provider_rate)) * (
            1 if event_type == "CAPTURE" else -1
        )
        fee = (
            int(round_half_up(gross * Decimal("0.029"))) + 30
            if event_type == "CAPTURE"
            else 0
        )
        payout_date = day + days(payout_days)
        payout = self.add(
            "settlements",
            settlement_date=payout_date,
            settlement_currency="EUR",
            gross_amount_minor=gross,
            fee_amount_minor=fee,
            net_payout_minor=gross - fee,
            status="PAID",
            bank_reference=f"REMIT-{len(self.tables['settlements'])}",
        )
        item = self.add(
            "settlement_items",
            settlement_id=payout["settlement_id"],
            financial_event_id=event["financial_event_id"],
            transaction_currency=currency,
            transaction_amount_minor=cents,
            settlement_gross_eur_minor=gross,
            fee_eur_minor=fee,
            settlement_net_eur_minor=gross - fee,
            psp_fx_rate=provider_rate,
        )
        eur_cents = int(round_half_up(cents * reference_rate))
        debit_account, credit_account = EVENT_POSTINGS[event_type]
        payout_legs = [("1100", gross - fee, 0), ("6100", fee, 0), ("1200", 0, gross)]
        return SimpleNamespace(
            event=event,
            item=item,
            payout=payout,
            receipt=self.credit(
                gross - fee, payout_date + days(1), payout["bank_reference"]
            ),
            event_lines=self.post(
                "FINANCIAL_EVENT",
                event["financial_event_id"],
                day,
                (debit_account, eur_cents, 0),
                (credit_account, 0, eur_cents),
            ),
            payout_lines=self.post(
                "SETTLEMENT", payout["settlement_id"], day, *payout_legs
            ),
        )

    def credit(self, cents, day, reference):
        return self.add(
            "statement_transactions",
            booking_date=day,
            value_date=day,
            direction="CREDIT",
            currency="EUR",
            amount_minor=cents,
            counterparty="Provider",
            payment_reference=reference,
            status="BOOKED",
        )

    def copy_of(self, table_name, row, **overrides):
        """Add a copy of ``row`` with a new primary key and any column overrides."""
        values = {
            column: value
            for column, value in row.items()
            if column != TABLES[table_name].key
        }
        return self.add(table_name, **values | overrides)

    def write(self, directory):
        return write_tables(directory, **self.tables)


def build_corrupted_sources(seed, num_sales=160):
    """Build valid sources, then randomly inject nulls, perturbed values, wrong keys, duplicates and missing rows."""
    rng = random.Random(seed)
    builder = SourceDataBuilder()
    for interval, price in (("YEAR", 9999), ("WEEK", 5), ("MONTH", None)):
        builder.copy_of(
            "products",
            builder.product,
            billing_interval=interval,
            list_price_minor=price,
        )
    transactions = []
    for _ in range(num_sales):
        builder.product = rng.choice(builder.tables["products"])
        day = date(2025, 11, 28) + days(rng.randrange(70))
        price = rng.choice(
            [
                (999, "EUR"),
                (1099, "USD"),
                (50, "USD"),
                (899, "GBP"),
                (10900, "SEK"),
                (1, "EUR"),
            ]
        )
        sale = builder.sale(*price, day, payout_days=rng.choice([0, 1, 2, 5, 6, 9]))
        sale.subscription["started_at"] -= days(rng.choice([0, 0, 31, 365, 700]))
        sale.subscription["cancelled_at"] = rng.choice(
            [None, None, sale.event["event_at"]]
        )
        if rng.random() < 0.1:
            builder.copy_of("invoices", sale.invoice, invoice_status="UNCOLLECTIBLE")
        transactions.append(sale)
        while rng.random() < 0.3:
            event_type = rng.choice(["REFUND", "REFUND", "CHARGEBACK"])
            transactions.append(
                builder.reversal(
                    transactions[-1],
                    rng.choice([1, 500, price[0]]),
                    event_type,
                    day + days(3),
                )
            )
    for table in INCREMENTAL_TABLES:
        rows = builder.tables[table.name]
        for row in list(rows):
            if rng.random() < 0.04:
                builder.copy_of(table.name, row)
        for row in rows:
            corrupt_row(row, table, rows, rng)
        rows[:] = [
            row for row in rows if table.name == "products" or rng.random() > 0.03
        ]
    builder.tables["delivery_records"] = _build_corrupted_runs(builder, rng)
    builder.tables["fx_files"] = _build_corrupted_rate_files()
    return builder


def corrupt_row(row, table, table_rows, rng):
    for column, data_type in list(table.columns.items())[1:]:
        value, draw = row[column], rng.random()
        if draw < 0.015:
            row[column] = None
        elif draw < 0.035:
            row[column] = rng.choice(table_rows)[column]
        elif draw < 0.05 and value is not None:
            row[column] = _perturb_value(value, data_type, rng)


def _perturb_value(value, data_type, rng):
    match data_type:
        case "STRING":
            return rng.choice([value.swapcase(), value + " ", "", f'é "{value}",\r\n'])
        case "BIGINT":
            return rng.choice([value + 1, value - 2, value + 100, -value, 0])
        case "DATE" | "TIMESTAMP":
            return value + days(rng.choice([-400, -3, 1, 40]))
        case "BOOLEAN":
            return not value
    return round_half_up(value * Decimal(rng.choice(["1.04", "0.99", "0"])), 8)


def _build_corrupted_runs(builder, rng):
    """Build delivery records for runs that resend, update and insert rows. Some runs are deliberately malformed."""
    runs = {}
    for run_idx in range(8):
        rows_by_table = {}
        for table in INCREMENTAL_TABLES:
            existing_rows = builder.tables[table.name]
            rows_by_table[table.name] = [
                dict(row) for row in rng.choices(existing_rows[:12], k=6)
            ]
            for row in rows_by_table[table.name]:
                corrupt_row(row, table, existing_rows, rng)
                if rng.random() < 0.4:
                    row[table.key] = f'late "{rng.randrange(5)}"'
                if row.get("created_at"):
                    row["created_at"] = row["created_at"].astimezone(
                        timezone(-timedelta(hours=5, minutes=30))
                    )
        runs[f"RUN-{run_idx}"] = build_run_files(**rows_by_table)
    runs["RUN-1"]["psp/financial_events.csv"][1] += ",surplus"
    runs["RUN-3"]["billing/invoices.csv"][
        2
    ] = f",,,,2026-02-30,2026-02,,1e3,+7,{2**63},,2026-02-11T08:15:00,"
    del runs["RUN-4"]["_manifest.json"]
    del runs["RUN-6"]["psp/settlements.csv"][-1]
    return delivery_records(**runs)


def _build_corrupted_rate_files():
    header = "OBS_VALUE,FREQ,CURRENCY,CURRENCY_DENOM,EXR_TYPE,EXR_SUFFIX,TIME_PERIOD"
    files = [
        (
            "EXTRACT",
            "rate_date,currency,units_per_eur\r\n2025-12-15,USD,1.1\r\n\r\n2026-01-02,GBP,0.860000005\r\n",
        ),
        ("EXTRACT", "rate_date,currency,units_per_eur\n2026-01-02,USD,-1\n"),
        (
            "RESPONSE",
            f"\ufeff{header}\n1.17,D,USD,EUR,SP00,A,2026-01-02\n4.3,D,PLN,EUR,SP00,A,2025-12-24",
        ),
        ("RESPONSE", f'{header}\n"1.18",D,USD,EUR,SP00,A,2026-01-02,surplus\n'),
        ("RESPONSE", f"{header}\n1.19,M,USD,EUR,SP00,A,2026-01-02\n"),
    ]
    return [
        {
            "file_name": f"{i}.csv",
            "file_kind": file_kind,
            "received_at": RECEIVED_AT + days(i),
            "file_text": text,
        }
        for i, (file_kind, text) in enumerate(files)
    ]
