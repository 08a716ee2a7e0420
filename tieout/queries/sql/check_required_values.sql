SELECT table_name, column_name, count(fields) AS row_count, row_count - count(fields ->> column_name) AS null_count,
    null_count = 0 AS is_passed
FROM source_columns LEFT JOIN source_rows USING (table_name)
WHERE table_name || '.' || column_name NOT IN (
    'subscriptions.cancelled_at', 'payment_attempts.failure_code', 'payment_attempts.provider_transaction_id',
    'financial_events.payment_attempt_id', 'financial_events.original_capture_id', 'settlements.bank_reference')
GROUP BY table_name, column_name
