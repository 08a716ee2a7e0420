SELECT bank_transaction_id, booking_date, value_date, direction, currency,
    (amount_minor * 0.01)::DECIMAL(18,2) AS bank_amount, counterparty, payment_reference, status AS bank_status,
    _loaded_at, _batch_id
FROM statement_transactions
