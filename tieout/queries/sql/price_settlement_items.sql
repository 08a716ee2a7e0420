SELECT financial_event_id, event_date + 2 AS eligible_date, currency AS transaction_currency,
    amount_minor AS transaction_amount_minor,
    if(currency = 'EUR', 1, round(rate * 0.997, 8))::DECIMAL(18,8) AS psp_fx_rate,
    round(amount_minor * psp_fx_rate)::BIGINT * if(event_type = 'CAPTURE', 1, -1) AS settlement_gross_eur_minor,
    if(event_type = 'CAPTURE', round(abs(settlement_gross_eur_minor) * 0.029) + 30, 0)::BIGINT AS fee_eur_minor,
    settlement_gross_eur_minor - fee_eur_minor AS settlement_net_eur_minor
FROM bookable_events
