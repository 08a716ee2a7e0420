SELECT 'BANK-' || settlement_id AS bank_transaction_id, settlement_id, settlement_date + 1 AS booking_date,
    booking_date AS value_date, 'CREDIT' AS direction, 'EUR' AS currency, net_payout_minor AS amount_minor,
    bank_reference AS payment_reference, 'BOOKED' AS status
FROM settlements s WHERE s.status = 'PAID'
