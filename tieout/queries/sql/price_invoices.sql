SELECT 'INV-' || subscription_id || '-' || invoice_date AS invoice_id, subscription_id, customer_id, product_id,
    invoice_date, invoice_date AS due_date, currency, list_price_minor AS subtotal_minor, 0::BIGINT AS tax_minor,
    list_price_minor AS total_minor, 'OPEN' AS invoice_status
FROM billing_schedule JOIN subscriptions USING (subscription_id) JOIN products USING (product_id)
WHERE list_price_minor IS NOT NULL
