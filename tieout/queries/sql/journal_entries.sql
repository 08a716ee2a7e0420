SELECT journal_entry_id, count(*) AS journal_line_count, count(*) FILTER (dr > 0) AS debit_line_count,
    count(*) FILTER (cr > 0) AS credit_line_count,
    count(DISTINCT l.posting_date) AS posting_date_count,
    if(posting_date_count = 1, any_value(l.posting_date), NULL) AS posting_date,
    count(DISTINCT l.source_system) AS source_system_count,
    if(source_system_count = 1, any_value(l.source_system), NULL) AS source_system,
    count(DISTINCT l.source_reference_type) AS source_reference_type_count,
    if(source_reference_type_count = 1, any_value(l.source_reference_type), NULL) AS source_reference_type,
    count(DISTINCT l.source_reference) AS source_reference_count,
    if(source_reference_count = 1, any_value(l.source_reference), NULL) AS source_reference,
    count(DISTINCT l.journal_status) AS journal_status_count,
    if(journal_status_count = 1, any_value(l.journal_status), NULL) AS journal_status,
    sum(dr)::DECIMAL(18,2) AS total_debit_eur_amount, sum(cr)::DECIMAL(18,2) AS total_credit_eur_amount,
    sum(if(account_code = '1100', dr, 0))::DECIMAL(18,2) AS bank_debit_eur_amount,
    sum(if(account_code = '1200', dr, 0))::DECIMAL(18,2) AS psp_clearing_debit_eur_amount,
    sum(if(account_code = '1200', cr, 0))::DECIMAL(18,2) AS psp_clearing_credit_eur_amount,
    sum(if(account_code = '4000', cr, 0))::DECIMAL(18,2) AS sales_clearing_credit_eur_amount,
    sum(if(account_code = '6100', dr, 0))::DECIMAL(18,2) AS payment_processing_fee_debit_eur_amount,
    sum(if(account_code = '6200', dr, 0))::DECIMAL(18,2) AS chargeback_loss_debit_eur_amount,
    sum(if(account_code = '6300', dr, 0))::DECIMAL(18,2) AS customer_refund_debit_eur_amount,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at, max(l._loaded_at) AS _loaded_at,
    count(DISTINCT l._batch_id) AS batch_id_count, if(batch_id_count = 1, any_value(l._batch_id), NULL) AS _batch_id,
    sum(dr - cr)::DECIMAL(18,2) AS journal_balance_difference_eur
FROM (
    SELECT *, coalesce(debit_eur_minor, 0) * 0.01 AS dr, coalesce(credit_eur_minor, 0) * 0.01 AS cr FROM journal_lines
) l
GROUP BY journal_entry_id
