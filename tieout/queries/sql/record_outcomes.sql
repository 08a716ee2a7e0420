-- For each record of an accepted run, whether it adds its key and whether it is the key's final row.
SELECT run_id, table_name, record_key, _batch_id,
    s.fields IS NULL AND row_number() OVER writes = 1 AS is_insert,
    if(table_name IN ('products', 'subscriptions', 'invoices', 'settlements'),
        lead(run_id) OVER writes IS NULL, is_insert) AS survives
FROM readable_records LEFT JOIN source_rows s USING (table_name, record_key)
WHERE is_accepted
WINDOW writes AS (PARTITION BY table_name, record_key ORDER BY run_id, record_no)
