SELECT table_name, column_name, fields ->> column_name AS bad_value, count(*) AS row_count
FROM (
    SELECT *, CASE
        WHEN column_name = 'currency' AND table_name = 'fx_rates' THEN 'USD GBP PLN SEK'
        WHEN column_name IN ('currency', 'transaction_currency') THEN 'EUR USD GBP PLN SEK'
        WHEN column_name = 'settlement_currency' THEN 'EUR'
        WHEN column_name = 'product_family' THEN 'CORE_SECURITY PRIVACY IDENTITY CONNECTIVITY'
        WHEN column_name = 'billing_interval' THEN 'MONTH YEAR'
        WHEN column_name = 'subscription_status' THEN 'ACTIVE PAST_DUE CANCELLED'
        WHEN column_name = 'invoice_status' THEN 'OPEN PAID VOID UNCOLLECTIBLE'
        WHEN column_name = 'payment_method_type' THEN 'CARD PAYPAL APPLE_PAY GOOGLE_PAY'
        WHEN column_name = 'status' AND table_name = 'payment_attempts' THEN 'SUCCEEDED DECLINED CANCELLED'
        WHEN column_name = 'status' AND table_name = 'settlements' THEN 'PENDING PAID FAILED'
        WHEN column_name = 'status' THEN 'BOOKED PENDING'
        WHEN column_name = 'event_type' THEN 'CAPTURE REFUND CHARGEBACK'
        WHEN column_name = 'direction' THEN 'CREDIT DEBIT'
        WHEN column_name = 'account_code' THEN '1100 1200 4000 6100 6200 6300'
        WHEN column_name = 'source_reference_type' THEN 'FINANCIAL_EVENT SETTLEMENT'
        WHEN column_name = 'journal_status' THEN 'POSTED DRAFT REVERSED'
    END AS vocabulary
    FROM source_columns WHERE vocabulary IS NOT NULL
) JOIN source_rows USING (table_name)
WHERE NOT list_contains(split(vocabulary, ' '), fields ->> column_name)
GROUP BY ALL
