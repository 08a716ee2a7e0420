WITH keys(table_name, key_name, key_value) AS (
    SELECT table_name, if(table_name = 'fx_rates', 'rate_date,currency', column_name), record_key
    FROM source_columns JOIN source_rows USING (table_name) WHERE place = 1
    UNION ALL SELECT 'settlement_items', 'financial_event_id', financial_event_id FROM settlement_items
    UNION ALL SELECT 'payment_attempts', 'provider_transaction_id', provider_transaction_id FROM payment_attempts
    UNION ALL SELECT 'financial_events', 'provider_transaction_id', provider_transaction_id FROM financial_events
    UNION ALL SELECT 'settlements', 'bank_reference', bank_reference FROM settlements
)
SELECT *, count(key_value) AS row_count FROM keys GROUP BY table_name, key_name, key_value HAVING row_count > 1
