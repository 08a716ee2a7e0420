SELECT invoice_date AS business_date, product_id, invoice_currency AS currency, count(*) AS invoice_count,
    count(*) FILTER (invoice_status = 'PAID') AS paid_invoice_count,
    count(*) FILTER (invoice_status = 'UNCOLLECTIBLE') AS uncollectible_invoice_count,
    count(*) FILTER (has_capture) AS invoice_with_capture_count,
    sum(ifnull(total_amount, 0))::DECIMAL(18,2) AS invoice_total_amount
FROM invoice_payment_summary WHERE invoice_date <= DATE '2026-01-31'
GROUP BY ALL
