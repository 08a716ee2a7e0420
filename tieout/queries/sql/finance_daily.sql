WITH keyed AS (
    SELECT DISTINCT business_date, product_id, currency,
        if(currency IS NULL, NULL, (business_date, product_id, currency)) AS day_key
    FROM (FROM invoice_daily UNION ALL BY NAME FROM payment_daily UNION ALL BY NAME FROM exception_daily)
), wide AS (
    SELECT k.*, product_name, product_family, i.* EXCLUDE (business_date, product_id, currency),
        p.* EXCLUDE (business_date, product_id, currency), e.* EXCLUDE (business_date, product_id, currency)
    FROM keyed k
    LEFT JOIN products c ON c.product_id = k.product_id
    LEFT JOIN invoice_daily i ON day_key IS NOT DISTINCT FROM (i.business_date, i.product_id, i.currency)
    LEFT JOIN payment_daily p ON day_key IS NOT DISTINCT FROM (p.business_date, p.product_id, p.currency)
    LEFT JOIN exception_daily e ON day_key IS NOT DISTINCT FROM (e.business_date, e.product_id, e.currency)
)
SELECT business_date, product_id, product_name, product_family, currency,
    coalesce(COLUMNS('invoice|capture|refund|chargeback|payment'), 0), amount_reconciliation_rate,
    coalesce(COLUMNS('exception'), 0)
FROM wide
