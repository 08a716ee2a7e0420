"""Referential integrity checks for orphan records and ambiguous matches, which the exception controls mostly miss."""

from pyspark.sql import DataFrame

from tieout.functions.sql import literal, named_columns, inline_rows
from tieout.operators.joins import lookup_join, find_orphans, union_all
from tieout.operators.matching.payments import IS_CAPTURE, IS_REVERSAL
from tieout.operators.matching.payouts import IS_RECEIPT
from tieout.sources.catalog import TABLES
from tieout.sources.tables import Sources


def find_orphan_records(sources: Sources) -> DataFrame:
    """Return one row per source record and foreign key whose value is null or has no parent record."""

    def select_refs(table_name: str, column: str, condition: str = "true") -> DataFrame:
        return (
            sources[table_name]
            .filter(condition)
            .selectExpr(
                f"{literal(table_name)} AS table_name",
                f"{TABLES[table_name].key} AS record_key",
                f"{literal(column)} AS column_name",
                f"{column} AS missing_value",
            )
        )

    def find_unmatched_refs(
        parent_df: DataFrame, parent_key: str, *child_dfs: DataFrame
    ) -> DataFrame:
        return find_orphans(
            union_all(child_dfs), parent_df, "missing_value", parent_key
        )

    def select_ledger_refs(condition: str) -> DataFrame:
        return select_refs("journal_lines", "source_reference", condition)

    events_df = sources["financial_events"]
    settlements_df = sources["settlements"]
    return union_all(
        [
            find_unmatched_refs(
                sources["products"],
                "product_id",
                select_refs("subscriptions", "product_id"),
                select_refs("invoices", "product_id"),
            ),
            find_unmatched_refs(
                sources["subscriptions"],
                "subscription_id",
                select_refs("invoices", "subscription_id"),
            ),
            find_unmatched_refs(
                sources["invoices"],
                "invoice_id",
                select_refs("payment_attempts", "invoice_id"),
                select_refs("financial_events", "invoice_id"),
            ),
            find_unmatched_refs(
                sources["payment_attempts"],
                "payment_attempt_id",
                select_refs("financial_events", "payment_attempt_id", IS_CAPTURE),
            ),
            find_unmatched_refs(
                events_df.filter(IS_CAPTURE),
                "financial_event_id",
                select_refs("financial_events", "original_capture_id", IS_REVERSAL),
            ),
            find_unmatched_refs(
                events_df,
                "financial_event_id",
                select_refs("settlement_items", "financial_event_id"),
                select_ledger_refs("source_reference_type = 'FINANCIAL_EVENT'"),
            ),
            find_unmatched_refs(
                settlements_df,
                "settlement_id",
                select_refs("settlement_items", "settlement_id"),
                select_ledger_refs("source_reference_type = 'SETTLEMENT'"),
            ),
            find_unmatched_refs(
                settlements_df.select("bank_reference").distinct(),
                "bank_reference",
                select_refs("statement_transactions", "payment_reference", IS_RECEIPT),
            ),
            select_ledger_refs(
                "(source_reference_type IN ('FINANCIAL_EVENT', 'SETTLEMENT')) IS NOT TRUE"
            ),
        ]
    )


def _match_summary_struct(id_column: str, count_expr: str = "count(*)") -> str:
    return f"named_struct('match_count', {count_expr}, 'first_match_id', min({id_column}), 'last_match_id', max({id_column}))"


def find_ambiguous_matches(
    sources: Sources, journal_entries_df: DataFrame
) -> DataFrame:
    """Find events and payouts that match multiple settlement items, payouts, receipts or posted journal entries."""
    events_df = sources["financial_events"]
    settlements_df = sources["settlements"]
    item_matches_df = (
        sources["settlement_items"]
        .groupBy("financial_event_id")
        .agg(
            *named_columns(
                items=_match_summary_struct("settlement_item_id"),
                payouts=_match_summary_struct(
                    "settlement_id", "count(DISTINCT settlement_id)"
                ),
            )
        )
        .filter("items.match_count > 1")
        .selectExpr(
            "'FINANCIAL_EVENT' AS entity_type",
            "financial_event_id AS entity_id",
            inline_rows(
                {"finding": "'SEVERAL_ITEMS'", "matches": "items"},
                {"finding": "'SEVERAL_SETTLEMENTS'", "matches": "payouts"},
            ),
        )
    )
    posting_matches_df = (
        journal_entries_df.filter("is_posted")
        .groupBy(
            *named_columns(
                entity_type="source_reference_type", entity_id="source_reference"
            )
        )
        .agg(
            *named_columns(
                finding="'SEVERAL_POSTINGS'",
                matches=_match_summary_struct("journal_entry_id"),
            )
        )
    )
    entities_df = events_df.selectExpr(
        "'FINANCIAL_EVENT' AS entity_type", "financial_event_id AS entity_id"
    ).union(settlements_df.selectExpr("'SETTLEMENT'", "settlement_id"))
    receipts_df = (
        sources["statement_transactions"]
        .filter(IS_RECEIPT)
        .groupBy("payment_reference")
        .agg(*named_columns(matches=_match_summary_struct("bank_transaction_id")))
    )
    receipt_matches_df = lookup_join(
        settlements_df, receipts_df, "bank_reference", "payment_reference", "inner"
    ).selectExpr(
        "'SETTLEMENT' AS entity_type",
        "settlement_id AS entity_id",
        "'SEVERAL_RECEIPTS' AS finding",
        "matches",
    )
    return (
        item_matches_df.unionByName(posting_matches_df)
        .join(entities_df, ["entity_type", "entity_id"])
        .unionByName(receipt_matches_df)
        .filter("matches.match_count > 1")
        .selectExpr("entity_type", "entity_id", "finding", "matches.*")
    )
