WITH dated AS (
    SELECT *, event_at::DATE AS event_date, (amount_minor * 0.01)::DECIMAL(20,2) AS amount,
        CASE WHEN event_type = 'CAPTURE' THEN amount WHEN event_type IN ('REFUND', 'CHARGEBACK') THEN -amount END
            AS flow
    FROM financial_events
)
SELECT financial_event_id, event_type, payment_attempt_id, invoice_id, original_capture_id, event_at, event_date,
    e.currency, amount::DECIMAL(18,2) AS event_amount, flow::DECIMAL(18,2) AS signed_event_amount,
    rate_date AS reference_fx_rate_date, eur_per_unit AS reference_fx_rate,
    round(amount * eur_per_unit, 2)::DECIMAL(18,2) AS event_amount_eur,
    round(flow * eur_per_unit, 2)::DECIMAL(18,2) AS signed_event_amount_eur,
    (event_date - rate_date)::INT AS reference_fx_age_days, provider_transaction_id, e._loaded_at, e._batch_id
FROM dated e ASOF LEFT JOIN stage_fx_rates r ON e.currency = r.currency AND e.event_date >= r.rate_date
