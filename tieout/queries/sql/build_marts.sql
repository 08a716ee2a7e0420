WITH due AS (FROM payment_reconciliation WHERE capture_date <= DATE '2026-01-31'),
measures(measure_name, source, mart) AS (
    SELECT 'payment_rows', (SELECT count(*) FROM financial_events WHERE event_type = 'CAPTURE'), count(*)
    FROM payment_reconciliation
    UNION ALL SELECT 'settlement_rows', (SELECT count(*) FROM settlements), count(*) FROM settlement_reconciliation
    UNION ALL
    SELECT 'invoice_count', (SELECT count(*) FROM invoices WHERE invoice_date <= DATE '2026-01-31'),
        sum(invoice_count)::BIGINT
    FROM finance_daily
    UNION ALL SELECT 'capture_count', (SELECT count(*) FROM due), sum(capture_count)::BIGINT FROM finance_daily
    UNION ALL
    SELECT 'valued_capture_amount_eur', (SELECT sum(capture_amount_eur) FROM due), sum(valued_capture_amount_eur)
    FROM finance_daily
    UNION ALL
    SELECT 'exception_count', (SELECT count(*) FROM reconciliation_exceptions), sum(exception_count)::BIGINT
    FROM finance_daily
)
SELECT measure_name, ifnull(source, 0)::DECIMAL(18,2) AS source_value, ifnull(mart, 0)::DECIMAL(18,2) AS mart_value,
    abs(source_value - mart_value) <= 0.01 AS is_conserved
FROM measures
