WITH milestones AS (
    SELECT invoice_id, 2 AS reached, NULL AS cash_date FROM payment_attempts
    UNION ALL
    SELECT invoice_id,
        CASE WHEN s.settlement_id IS NULL THEN 3 WHEN eligible_bank_receipt_count <> 1 THEN 4
            WHEN p.posted_journal_entry_count <> 1 OR s.posted_journal_entry_count <> 1 THEN 5 ELSE 6 END,
        bank_booking_date
    FROM payment_reconciliation p LEFT JOIN settlement_reconciliation s ON s.settlement_id = p.settlement_id
)
SELECT invoice_id,
    ['ISSUED', 'ATTEMPTED', 'CAPTURED', 'SETTLED', 'BANKED', 'POSTED'][ifnull(max(reached), 1)] AS stage,
    count(*) FILTER (reached >= 3) AS capture_count, min(m.cash_date) AS cash_date,
    (min(m.cash_date) - invoice_date)::INT AS cash_delay_days
FROM invoices LEFT JOIN milestones m USING (invoice_id)
GROUP BY invoice_id, invoice_date
