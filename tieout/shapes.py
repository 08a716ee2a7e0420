"""The published schema of each model: its primary key, and its columns in the order that consumers rely on."""

from typing import NamedTuple


class ModelSchema(NamedTuple):
    """A model's primary key columns and full column list."""

    key: tuple[str, ...]
    columns: tuple[str, ...]


def _parse_model_schema(key: str, columns: str) -> ModelSchema:
    return ModelSchema(tuple(key.split()), tuple(columns.split()))


MODEL_SCHEMAS = {
    "events_with_fx": _parse_model_schema(
        "financial_event_id",
        """
        financial_event_id event_type payment_attempt_id invoice_id original_capture_id event_at event_date
        currency event_amount signed_event_amount reference_fx_rate_date reference_fx_rate event_amount_eur
        signed_event_amount_eur reference_fx_age_days provider_transaction_id _loaded_at _batch_id
        """,
    ),
    "capture_lifecycle": _parse_model_schema(
        "capture_id",
        """
        capture_id payment_attempt_id invoice_id capture_at capture_date currency capture_amount
        capture_amount_eur reference_fx_rate_date reference_fx_rate reference_fx_age_days
        post_capture_event_count refund_event_count refund_amount refund_amount_eur chargeback_event_count
        chargeback_amount chargeback_amount_eur post_capture_signed_amount net_capture_amount
        net_capture_amount_eur has_refund has_chargeback first_post_capture_event_at
        last_post_capture_event_at provider_transaction_id _loaded_at _batch_id
        """,
    ),
    "invoice_payment_summary": _parse_model_schema(
        "invoice_id",
        """
        invoice_id subscription_id customer_id product_id invoice_date due_date invoice_currency
        subtotal_amount tax_amount total_amount invoice_status payment_attempt_count successful_attempt_count
        declined_attempt_count cancelled_attempt_count first_attempt_at last_attempt_at
        first_successful_attempt_at last_successful_attempt_at capture_count first_capture_at last_capture_at
        capture_amount capture_amount_eur refund_event_count refund_amount refund_amount_eur
        chargeback_event_count chargeback_amount chargeback_amount_eur net_payment_amount
        net_payment_amount_eur has_capture has_refund has_chargeback created_at updated_at _loaded_at
        _batch_id
        """,
    ),
    "event_settlement_mapping": _parse_model_schema(
        "financial_event_id",
        """
        financial_event_id event_type payment_attempt_id invoice_id original_capture_id event_at event_date
        currency event_amount signed_event_amount reference_fx_rate_date reference_fx_rate
        reference_fx_age_days event_amount_eur signed_event_amount_eur settlement_item_count settlement_count
        settlement_id settlement_date settlement_status bank_reference settlement_delay_days
        settlement_transaction_amount settlement_gross_eur_amount settlement_fee_eur_amount
        settlement_net_eur_amount psp_fx_rate psp_fx_rate_variance_ratio provider_transaction_id _loaded_at
        _batch_id
        """,
    ),
    "settlement_bank_context": _parse_model_schema(
        "settlement_id",
        """
        settlement_id settlement_date settlement_currency gross_amount fee_amount net_payout_amount
        settlement_status bank_reference settlement_item_count settled_financial_event_count
        item_gross_eur_amount item_fee_eur_amount item_net_eur_amount gross_header_minus_items_amount
        fee_header_minus_items_amount net_header_minus_items_amount bank_reference_match_count
        eligible_bank_receipt_count bank_transaction_id bank_booking_date bank_value_date bank_amount
        bank_delay_days bank_minus_settlement_amount created_at _loaded_at _batch_id
        """,
    ),
    "journal_entries": _parse_model_schema(
        "journal_entry_id",
        """
        journal_entry_id journal_line_count debit_line_count credit_line_count posting_date_count posting_date
        source_system_count source_system source_reference_type_count source_reference_type
        source_reference_count source_reference journal_status_count journal_status total_debit_eur_amount
        total_credit_eur_amount bank_debit_eur_amount psp_clearing_debit_eur_amount
        psp_clearing_credit_eur_amount sales_clearing_credit_eur_amount
        payment_processing_fee_debit_eur_amount chargeback_loss_debit_eur_amount
        customer_refund_debit_eur_amount first_created_at last_created_at _loaded_at batch_id_count _batch_id
        journal_balance_difference_eur
        """,
    ),
    "source_reference_summary": _parse_model_schema(
        "source_reference_type source_reference",
        """
        source_reference_type source_reference journal_entry_match_count posted_journal_entry_count
        posted_journal_entry_id posted_posting_date first_posted_date last_posted_date
        posted_total_debit_eur_amount posted_total_credit_eur_amount posted_journal_balance_difference_eur
        posted_bank_debit_eur_amount posted_psp_clearing_debit_eur_amount
        posted_psp_clearing_credit_eur_amount posted_sales_clearing_credit_eur_amount
        posted_processing_fee_debit_eur_amount posted_chargeback_loss_debit_eur_amount
        posted_customer_refund_debit_eur_amount
        """,
    ),
    "event_accounting_context": _parse_model_schema(
        "financial_event_id",
        """
        financial_event_id event_type payment_attempt_id invoice_id original_capture_id event_at event_date
        currency event_amount signed_event_amount reference_fx_rate_date reference_fx_rate event_amount_eur
        signed_event_amount_eur journal_entry_match_count posted_journal_entry_count posted_journal_entry_id
        posted_posting_date accounting_posting_delay_days posted_total_debit_eur_amount
        posted_total_credit_eur_amount posted_journal_balance_difference_eur expected_debit_account_code
        expected_credit_account_code ledger_expected_debit_eur_amount ledger_expected_credit_eur_amount
        ledger_debit_minus_expected_amount_eur ledger_credit_minus_expected_amount_eur provider_transaction_id
        _loaded_at _batch_id
        """,
    ),
    "settlement_accounting_context": _parse_model_schema(
        "settlement_id",
        """
        settlement_id settlement_date settlement_currency gross_amount fee_amount net_payout_amount
        settlement_status bank_reference journal_entry_match_count posted_journal_entry_count
        posted_journal_entry_id posted_posting_date accounting_posting_delay_days
        posted_total_debit_eur_amount posted_total_credit_eur_amount posted_journal_balance_difference_eur
        ledger_bank_debit_eur_amount ledger_fee_debit_eur_amount ledger_psp_clearing_credit_eur_amount
        ledger_bank_minus_expected_amount_eur ledger_fee_minus_expected_amount_eur
        ledger_clearing_minus_expected_amount_eur created_at _loaded_at _batch_id
        """,
    ),
    "payment_reconciliation": _parse_model_schema(
        "capture_id",
        """
        capture_id payment_attempt_id invoice_id subscription_id customer_id product_id product_name
        product_family is_product_mapped invoice_date due_date invoice_status invoice_currency
        invoice_total_amount capture_at capture_date capture_currency capture_amount capture_amount_eur
        reference_fx_rate_date reference_fx_rate reference_fx_age_days invoice_capture_count
        capture_currency_matches_invoice capture_minus_invoice_amount capture_amount_matches_invoice
        refund_event_count refund_amount refund_amount_eur chargeback_event_count chargeback_amount
        chargeback_amount_eur net_capture_amount net_capture_amount_eur has_refund has_chargeback
        settlement_item_count settlement_count settlement_id settlement_date settlement_status
        settlement_delay_days settlement_transaction_amount settlement_gross_eur_amount
        settlement_fee_eur_amount settlement_net_eur_amount psp_fx_rate psp_fx_rate_variance_ratio
        is_fx_rate_outlier journal_entry_match_count posted_journal_entry_count posted_journal_entry_id
        posted_posting_date accounting_posting_delay_days expected_debit_account_code
        expected_credit_account_code ledger_expected_debit_eur_amount ledger_expected_credit_eur_amount
        ledger_debit_minus_expected_amount_eur ledger_credit_minus_expected_amount_eur
        posted_journal_balance_difference_eur is_ledger_amount_within_tolerance
        is_journal_balanced_within_tolerance provider_transaction_id _loaded_at _batch_id
        """,
    ),
    "settlement_reconciliation": _parse_model_schema(
        "settlement_id",
        """
        settlement_id settlement_date settlement_currency gross_amount fee_amount net_payout_amount
        settlement_status bank_reference settlement_item_count settled_financial_event_count
        item_gross_eur_amount item_fee_eur_amount item_net_eur_amount gross_header_minus_items_amount
        fee_header_minus_items_amount net_header_minus_items_amount is_settlement_total_within_tolerance
        bank_reference_match_count eligible_bank_receipt_count bank_transaction_id bank_booking_date
        bank_value_date bank_amount bank_delay_days bank_minus_settlement_amount
        is_bank_amount_within_tolerance journal_entry_match_count posted_journal_entry_count
        posted_journal_entry_id posted_posting_date accounting_posting_delay_days
        posted_total_debit_eur_amount posted_total_credit_eur_amount posted_journal_balance_difference_eur
        ledger_bank_debit_eur_amount ledger_fee_debit_eur_amount ledger_psp_clearing_credit_eur_amount
        ledger_bank_minus_expected_amount_eur ledger_fee_minus_expected_amount_eur
        ledger_clearing_minus_expected_amount_eur is_ledger_amount_within_tolerance
        is_journal_balanced_within_tolerance created_at _loaded_at _batch_id
        """,
    ),
    "reconciliation_exceptions": _parse_model_schema(
        "exception_id",
        """
        exception_id exception_code exception_status severity entity_type entity_id business_date as_of_date
        product_id product_name product_family currency exception_amount_eur age_days observed_amount_eur
        expected_amount_eur difference_amount_eur control_source _loaded_at _batch_id
        """,
    ),
    "capture_status": _parse_model_schema(
        "capture_id",
        """
        capture_id linked_exception_count pending_exception_count open_break_exception_count
        resolved_exception_count excluded_exception_count critical_exception_count
        capture_reconciliation_status
        """,
    ),
    "finance_daily": _parse_model_schema(
        "business_date product_id currency",
        """
        business_date product_id product_name product_family currency invoice_count paid_invoice_count
        uncollectible_invoice_count invoice_with_capture_count invoice_total_amount capture_count
        capture_amount valued_capture_amount_eur unvalued_capture_count refund_amount valued_refund_amount_eur
        chargeback_amount valued_chargeback_amount_eur net_payment_amount valued_net_payment_amount_eur
        reconciled_capture_count pending_capture_count open_break_capture_count excluded_capture_count
        reconciled_capture_amount_eur pending_capture_amount_eur open_break_capture_amount_eur
        excluded_capture_amount_eur amount_reconciliation_rate exception_count pending_exception_count
        open_break_exception_count resolved_exception_count critical_exception_count warning_exception_count
        info_exception_count gross_exception_amount_eur open_break_exception_amount_eur
        pending_exception_amount_eur
        """,
    ),
}
