WITH itemized AS (
    SELECT e.*, count(settlement_item_id) AS items, count(DISTINCT settlement_id) AS payouts,
        if(payouts = 1, any_value(settlement_id), NULL) AS payout,
        if(count(DISTINCT psp_fx_rate) = 1, any_value(psp_fx_rate), NULL) AS rate,
        sum(transaction_amount_minor) AS moved, sum(settlement_gross_eur_minor) AS gross,
        sum(fee_eur_minor) AS fee, sum(settlement_net_eur_minor) AS net
    FROM events_with_fx e LEFT JOIN settlement_items USING (financial_event_id)
    GROUP BY ALL
), scaled AS (
    SELECT *, (reference_fx_rate::DECIMAL(38,8) * 100000000)::HUGEINT AS base,
        (rate::DECIMAL(38,8) * 100000000)::HUGEINT - base AS excess
    FROM itemized
)
SELECT financial_event_id, event_type, payment_attempt_id, invoice_id, original_capture_id, event_at, event_date,
    currency, event_amount, signed_event_amount, reference_fx_rate_date, reference_fx_rate, reference_fx_age_days,
    event_amount_eur, signed_event_amount_eur, items AS settlement_item_count, payouts AS settlement_count,
    payout AS settlement_id, settlement_date, status AS settlement_status, bank_reference,
    (settlement_date - event_date)::INT AS settlement_delay_days,
    (moved * 0.01)::DECIMAL(18,2) AS settlement_transaction_amount,
    (gross * 0.01)::DECIMAL(18,2) AS settlement_gross_eur_amount,
    (fee * 0.01)::DECIMAL(18,2) AS settlement_fee_eur_amount,
    (net * 0.01)::DECIMAL(18,2) AS settlement_net_eur_amount, rate AS psp_fx_rate,
    (sign(excess * base) * ((200000000 * abs(excess) + abs(base)) // nullif(2 * abs(base), 0))
        * 0.00000001)::DECIMAL(18,8) AS psp_fx_rate_variance_ratio,
    provider_transaction_id, e._loaded_at, e._batch_id
FROM scaled e LEFT JOIN settlements s ON s.settlement_id = e.payout
