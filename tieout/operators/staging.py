"""Stage source tables: convert amounts to decimals and rename ambiguous columns. No rows are dropped or corrected."""

from pyspark.sql import DataFrame

from tieout.functions.dates import utc_date
from tieout.functions.money import (
    RATE_TYPE,
    from_minor_units,
    invert_rate,
    signed_amount,
)
from tieout.functions.sql import named_columns
from tieout.sources.catalog import TABLES

# Maps each minor-unit source column to its staged decimal amount column, by table.
AMOUNT_COLUMN_RENAMES = {
    "products": {"list_price_minor": "list_price_amount"},
    "invoices": {
        "subtotal_minor": "subtotal_amount",
        "tax_minor": "tax_amount",
        "total_minor": "total_amount",
    },
    "payment_attempts": {"amount_minor": "attempt_amount"},
    "financial_events": {"amount_minor": "event_amount"},
    "settlements": {
        "gross_amount_minor": "gross_amount",
        "fee_amount_minor": "fee_amount",
        "net_payout_minor": "net_payout_amount",
    },
    "settlement_items": {
        "transaction_amount_minor": "transaction_amount",
        "settlement_gross_eur_minor": "settlement_gross_eur_amount",
        "fee_eur_minor": "fee_eur_amount",
        "settlement_net_eur_minor": "settlement_net_eur_amount",
    },
    "statement_transactions": {"amount_minor": "bank_amount"},
    "journal_lines": {
        "debit_eur_minor": "debit_eur_amount",
        "credit_eur_minor": "credit_eur_amount",
    },
}

RATE_COLUMNS = {
    "settlement_items": ["psp_fx_rate"],
    "fx_rates": ["units_per_eur", "eur_per_unit"],
}

_COLUMN_RENAMES = {
    "payment_attempts": {
        "payment_method_type": "payment_method",
        "status": "payment_status",
    },
    "settlements": {"status": "settlement_status"},
    "statement_transactions": {"status": "bank_status"},
}

# Derived columns added during staging, each placed directly after its source column.
_DERIVED_COLUMNS = {
    ("financial_events", "event_at"): f"{utc_date('event_at')} AS event_date",
    (
        "financial_events",
        "amount_minor",
    ): f"{from_minor_units(signed_amount('amount_minor'))} AS signed_event_amount",
}


def amount_columns(table_name: str) -> list[str]:
    """Return the amount column names of a staged table."""
    return [
        *AMOUNT_COLUMN_RENAMES.get(table_name, {}).values(),
        *(["signed_event_amount"] if table_name == "financial_events" else []),
    ]


def stage(table_name: str, source_df: DataFrame) -> DataFrame:
    """Apply the staging conversions, renames and derived columns to a source table."""
    if table_name == "fx_rates":
        return stage_fx_rates(source_df)
    amount_renames = AMOUNT_COLUMN_RENAMES.get(table_name, {})
    column_renames = _COLUMN_RENAMES.get(table_name, {})
    select_exprs = []
    for column in TABLES[table_name].stored_columns:
        if column in amount_renames:
            select_exprs.append(
                f"{from_minor_units(column)} AS {amount_renames[column]}"
            )
        else:
            select_exprs.append(
                f"{column} AS {column_renames[column]}"
                if column in column_renames
                else column
            )
        if (table_name, column) in _DERIVED_COLUMNS:
            select_exprs.append(_DERIVED_COLUMNS[table_name, column])
    return source_df.selectExpr(*select_exprs)


def stage_fx_rates(rates_df: DataFrame) -> DataFrame:
    """Return the published FX rates and their inverses, plus a derived EUR = 1 row for each rate date.

    The EUR row takes the maximum of each lineage column for its date. Each currency has at most one row per day,
    so the rates are partitioned by currency only, which is the partitioning the latest-rate lookup needs.
    """
    return (
        rates_df.selectExpr(
            "rate_date",
            "explode(array(currency, 'EUR')) AS currency",
            "units_per_eur",
            "_loaded_at",
            "_batch_id",
        )
        .repartition("currency")
        .groupBy("rate_date", "currency")
        .agg(
            *named_columns(
                units_per_eur=f"max(IF(currency = 'EUR', CAST(1 AS {RATE_TYPE}), units_per_eur))",
                _loaded_at="max(_loaded_at)",
                _batch_id="max(_batch_id)",
            )
        )
        .selectExpr(
            "rate_date",
            "currency",
            "units_per_eur",
            f"{invert_rate('units_per_eur')} AS eur_per_unit",
            "currency = 'EUR' AS is_derived_rate",
            "_loaded_at",
            "_batch_id",
        )
    )
