WITH credits AS (
    SELECT *, lower(regexp_replace(payment_reference, '[^A-Za-z0-9]', '', 'g')) AS quoted
    FROM bank_receipts ANTI JOIN settlements ON bank_reference = payment_reference
), payouts AS (
    SELECT *, nullif(lower(regexp_replace(bank_reference, '[^A-Za-z0-9]', '', 'g')), '') AS issued
    FROM settlements s ANTI JOIN bank_receipts ON bank_reference = payment_reference WHERE s.status = 'PAID'
)
SELECT settlement_id, count(bank_transaction_id) OVER payout AS candidate_count, bank_transaction_id,
    CASE WHEN issued = quoted THEN 'REFERENCE' WHEN bank_transaction_id IS NOT NULL THEN 'AMOUNT_DATE' END AS match_kind
FROM payouts LEFT JOIN credits
    ON issued = quoted OR (amount_minor = net_payout_minor AND booking_date - settlement_date BETWEEN 0 AND 2)
WINDOW payout AS (PARTITION BY settlement_id)
QUALIFY row_number() OVER (payout ORDER BY match_kind DESC, booking_date NULLS LAST, bank_transaction_id) = 1
