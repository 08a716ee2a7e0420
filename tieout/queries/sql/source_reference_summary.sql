SELECT source_reference_type, source_reference, count(*) AS journal_entry_match_count,
    sum(posted)::BIGINT AS posted_journal_entry_count,
    if(sum(posted) = 1, any_value(journal_entry_id) FILTER (posted = 1), NULL) AS posted_journal_entry_id,
    if(sum(posted) = 1, any_value(posting_date) FILTER (posted = 1), NULL) AS posted_posting_date,
    min(posting_date) FILTER (posted = 1) AS first_posted_date,
    max(posting_date) FILTER (posted = 1) AS last_posted_date,
    sum(posted * total_debit_eur_amount)::DECIMAL(18,2) AS posted_total_debit_eur_amount,
    sum(posted * total_credit_eur_amount)::DECIMAL(18,2) AS posted_total_credit_eur_amount,
    sum(nullif(posted, 0) * journal_balance_difference_eur)::DECIMAL(18,2) AS posted_journal_balance_difference_eur,
    sum(posted * bank_debit_eur_amount)::DECIMAL(18,2) AS posted_bank_debit_eur_amount,
    sum(posted * psp_clearing_debit_eur_amount)::DECIMAL(18,2) AS posted_psp_clearing_debit_eur_amount,
    sum(posted * psp_clearing_credit_eur_amount)::DECIMAL(18,2) AS posted_psp_clearing_credit_eur_amount,
    sum(posted * sales_clearing_credit_eur_amount)::DECIMAL(18,2) AS posted_sales_clearing_credit_eur_amount,
    sum(posted * payment_processing_fee_debit_eur_amount)::DECIMAL(18,2) AS posted_processing_fee_debit_eur_amount,
    sum(posted * chargeback_loss_debit_eur_amount)::DECIMAL(18,2) AS posted_chargeback_loss_debit_eur_amount,
    sum(posted * customer_refund_debit_eur_amount)::DECIMAL(18,2) AS posted_customer_refund_debit_eur_amount
FROM (SELECT *, if(journal_status = 'POSTED', 1, 0) AS posted FROM journal_entries)
WHERE source_reference_type IS NOT NULL AND source_reference IS NOT NULL
GROUP BY ALL
