"""Source table definitions: schemas, primary keys, load modes and data contracts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from tieout.accounts import ACCOUNT_NAMES

LINEAGE_COLUMNS = {"_loaded_at": "TIMESTAMP", "_batch_id": "STRING"}
FOREIGN_CURRENCIES = ("USD", "GBP", "PLN", "SEK")
CURRENCIES = ("EUR", *FOREIGN_CURRENCIES)

# Freshness thresholds per source system, as (warn, error) hours since the last load.
FRESHNESS_HOURS = {
    "billing": (26, 48),
    "psp": (6, 12),
    "bank": (26, 48),
    "accounting": (26, 48),
    "ecb": (72, 120),
}


class LoadMode(Enum):
    """How a load handles keys that already exist in the table."""

    APPEND = "the first write of a key wins"
    UPSERT = "the last write of a key wins"
    REPLACE = "each load replaces the whole table"


@dataclass(frozen=True)
class Table:
    """A source table definition.

    Attributes:
        ddl: The columns that the source system sends, in file order. Loading adds :data:`LINEAGE_COLUMNS`.
        key_size: The number of leading columns that form the primary key.
        optional: Nullable columns.
        also_unique: Non-key columns whose values should be unique.
        vocabularies: The accepted values of categorical columns.
    """

    system: str
    name: str
    load_mode: LoadMode
    ddl: str
    key_size: int = 1
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    vocabularies: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of source column names to SQL types."""
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | LINEAGE_COLUMNS

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_columns.items()
        )

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(self.columns)[: self.key_size]

    @property
    def key(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (key,) = self.key_columns
        return key

    @property
    def manifest_name(self) -> str:
        return f"{self.system}/{self.name}"

    @property
    def file_path(self) -> str:
        """The relative path of the table's file within a delivered run."""
        return f"{self.manifest_name}.csv"


_SOURCE_TABLES = (
    Table(
        "billing",
        "products",
        LoadMode.UPSERT,
        "product_id STRING, product_name STRING, product_family STRING, billing_interval STRING, "
        "list_price_minor BIGINT, currency STRING, is_active BOOLEAN, created_at TIMESTAMP, "
        "updated_at TIMESTAMP",
        vocabularies={
            "product_family": ("CORE_SECURITY", "PRIVACY", "IDENTITY", "CONNECTIVITY"),
            "billing_interval": ("MONTH", "YEAR"),
            "currency": CURRENCIES,
        },
    ),
    Table(
        "billing",
        "subscriptions",
        LoadMode.UPSERT,
        "subscription_id STRING, customer_id STRING, product_id STRING, subscription_status STRING, "
        "started_at TIMESTAMP, cancelled_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP",
        optional=("cancelled_at",),
        vocabularies={"subscription_status": ("ACTIVE", "PAST_DUE", "CANCELLED")},
    ),
    Table(
        "billing",
        "invoices",
        LoadMode.UPSERT,
        "invoice_id STRING, subscription_id STRING, customer_id STRING, product_id STRING, "
        "invoice_date DATE, due_date DATE, currency STRING, subtotal_minor BIGINT, tax_minor BIGINT, "
        "total_minor BIGINT, invoice_status STRING, created_at TIMESTAMP, updated_at TIMESTAMP",
        vocabularies={
            "currency": CURRENCIES,
            "invoice_status": ("OPEN", "PAID", "VOID", "UNCOLLECTIBLE"),
        },
    ),
    Table(
        "psp",
        "payment_attempts",
        LoadMode.APPEND,
        "payment_attempt_id STRING, invoice_id STRING, provider_customer_id STRING, attempted_at TIMESTAMP, "
        "currency STRING, amount_minor BIGINT, payment_method_type STRING, status STRING, "
        "failure_code STRING, provider_transaction_id STRING",
        optional=("failure_code", "provider_transaction_id"),
        also_unique=("provider_transaction_id",),
        vocabularies={
            "currency": CURRENCIES,
            "payment_method_type": ("CARD", "PAYPAL", "APPLE_PAY", "GOOGLE_PAY"),
            "status": ("SUCCEEDED", "DECLINED", "CANCELLED"),
        },
    ),
    Table(
        "psp",
        "financial_events",
        LoadMode.APPEND,
        "financial_event_id STRING, event_type STRING, payment_attempt_id STRING, invoice_id STRING, "
        "original_capture_id STRING, event_at TIMESTAMP, currency STRING, amount_minor BIGINT, "
        "provider_transaction_id STRING",
        optional=("payment_attempt_id", "original_capture_id"),
        also_unique=("provider_transaction_id",),
        vocabularies={
            "event_type": ("CAPTURE", "REFUND", "CHARGEBACK"),
            "currency": CURRENCIES,
        },
    ),
    Table(
        "psp",
        "settlements",
        LoadMode.UPSERT,
        "settlement_id STRING, settlement_date DATE, settlement_currency STRING, gross_amount_minor BIGINT, "
        "fee_amount_minor BIGINT, net_payout_minor BIGINT, status STRING, bank_reference STRING, "
        "created_at TIMESTAMP",
        optional=("bank_reference",),
        also_unique=("bank_reference",),
        vocabularies={
            "settlement_currency": ("EUR",),
            "status": ("PENDING", "PAID", "FAILED"),
        },
    ),
    Table(
        "psp",
        "settlement_items",
        LoadMode.APPEND,
        "settlement_item_id STRING, settlement_id STRING, financial_event_id STRING, "
        "transaction_currency STRING, transaction_amount_minor BIGINT, settlement_gross_eur_minor BIGINT, "
        "fee_eur_minor BIGINT, settlement_net_eur_minor BIGINT, psp_fx_rate DECIMAL(18,8)",
        also_unique=("financial_event_id",),
        vocabularies={"transaction_currency": CURRENCIES},
    ),
    Table(
        "bank",
        "statement_transactions",
        LoadMode.APPEND,
        "bank_transaction_id STRING, booking_date DATE, value_date DATE, direction STRING, currency STRING, "
        "amount_minor BIGINT, counterparty STRING, payment_reference STRING, status STRING",
        vocabularies={
            "direction": ("CREDIT", "DEBIT"),
            "currency": CURRENCIES,
            "status": ("BOOKED", "PENDING"),
        },
    ),
    Table(
        "accounting",
        "journal_lines",
        LoadMode.APPEND,
        "journal_line_id STRING, journal_entry_id STRING, posting_date DATE, account_code STRING, "
        "account_name STRING, debit_eur_minor BIGINT, credit_eur_minor BIGINT, source_system STRING, "
        "source_reference_type STRING, source_reference STRING, journal_status STRING, created_at TIMESTAMP",
        vocabularies={
            "account_code": tuple(ACCOUNT_NAMES),
            "source_reference_type": ("FINANCIAL_EVENT", "SETTLEMENT"),
            "journal_status": ("POSTED", "DRAFT", "REVERSED"),
        },
    ),
    Table(
        "ecb",
        "fx_rates",
        LoadMode.REPLACE,
        "rate_date DATE, currency STRING, units_per_eur DECIMAL(18,8)",
        key_size=2,
        vocabularies={"currency": FOREIGN_CURRENCIES},
    ),
)

TABLES = {table.name: table for table in _SOURCE_TABLES}

# The nine tables delivered together in a run; FX rates arrive in separate files.
INCREMENTAL_TABLES = tuple(
    table for table in _SOURCE_TABLES if table.load_mode is not LoadMode.REPLACE
)

# Input schemas by name: the source tables, plus two landing tables for files that are not loaded yet.
SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {
    "fx_files": "file_name STRING, file_kind STRING, received_at TIMESTAMP, file_text STRING",
    "delivery_records": (
        "run_id STRING, file_path STRING, record_no BIGINT, record_text STRING, received_at TIMESTAMP"
    ),
}
