-- The columns of the ten source tables in order, with the file in which a run delivers them.
WITH systems(table_name, system) AS (VALUES
    ('products', 'billing'), ('subscriptions', 'billing'), ('invoices', 'billing'), ('payment_attempts', 'psp'),
    ('financial_events', 'psp'), ('settlements', 'psp'), ('settlement_items', 'psp'),
    ('statement_transactions', 'bank'), ('journal_lines', 'accounting'), ('fx_rates', NULL)
)
SELECT table_name, system, column_name, ordinal_position AS place, data_type,
    if(column_name IN ('_loaded_at', '_batch_id'), NULL, system || '/' || table_name || '.csv') AS file_path
FROM information_schema.columns JOIN systems USING (table_name)
