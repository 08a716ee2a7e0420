WITH due AS (
    SELECT subscription_id, invoice_date, period_no, list_price_minor, currency AS list_currency
    FROM billing_schedule JOIN subscriptions USING (subscription_id) JOIN products USING (product_id)
)
SELECT subscription_id, invoice_date,
    CASE WHEN count(invoice_id) = 0 THEN 'NOT_BILLED'
        WHEN count(period_no) = 0 THEN 'NOT_SCHEDULED'
        WHEN count(invoice_id) > 1 THEN 'BILLED_TWICE'
        WHEN bool_or((subtotal_minor, currency) IS DISTINCT FROM (list_price_minor, list_currency)) THEN 'WRONG_PRICE'
    END AS finding,
    count(invoice_id) AS invoice_count, sum(subtotal_minor)::BIGINT AS billed_minor,
    any_value(list_price_minor) AS expected_minor
FROM due FULL JOIN invoices USING (subscription_id, invoice_date)
WHERE subscription_id IS NOT NULL AND invoice_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY subscription_id, invoice_date HAVING finding IS NOT NULL
