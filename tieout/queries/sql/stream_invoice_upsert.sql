SELECT * EXCLUDE (is_accepted, origin) FROM delivered_invoices
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY origin DESC NULLS LAST) = 1
