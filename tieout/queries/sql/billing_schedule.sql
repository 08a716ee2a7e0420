WITH RECURSIVE steps AS (
    SELECT subscription_id, started_at::DATE AS invoice_date, 0 AS period_no, cancelled_at::DATE AS last_date,
        if(billing_interval = 'YEAR', INTERVAL 1 YEAR, INTERVAL 1 MONTH) AS step
    FROM subscriptions JOIN products USING (product_id) WHERE billing_interval IN ('MONTH', 'YEAR')
    UNION ALL
    SELECT subscription_id, (invoice_date + step)::DATE, period_no + 1, last_date, step
    FROM steps WHERE invoice_date < DATE '2026-03-31'
)
SELECT subscription_id, invoice_date, period_no
FROM steps WHERE invoice_date BETWEEN DATE '2026-01-01' AND least(DATE '2026-03-31', last_date)
