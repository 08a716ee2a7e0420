SELECT settlement_id, eligible_bank_receipt_count AS receipt_count, bank_transaction_id,
    bank_minus_settlement_amount AS difference_amount_eur, CASE receipt_count
    WHEN 0 THEN if(settlement_date + 2 >= DATE '2026-01-31', 'PENDING', 'MISSING')
    WHEN 1 THEN CASE abs(difference_amount_eur) > 0.01
        WHEN true THEN 'MISMATCH' WHEN false THEN 'RECEIVED' ELSE 'UNCHECKED' END
    ELSE 'AMBIGUOUS'
END AS cash_state
FROM settlement_bank_context WHERE settlement_status = 'PAID' AND settlement_date <= DATE '2026-01-31'
