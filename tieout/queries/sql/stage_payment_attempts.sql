SELECT payment_attempt_id, invoice_id, provider_customer_id, attempted_at, currency,
    (amount_minor * 0.01)::DECIMAL(18,2) AS attempt_amount, payment_method_type AS payment_method,
    status AS payment_status, failure_code, provider_transaction_id, _loaded_at, _batch_id
FROM payment_attempts
