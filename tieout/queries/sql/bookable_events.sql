-- The events that can be priced and posted, with the rate to use.
SELECT financial_event_id, event_type, event_date, currency, (event_amount * 100)::BIGINT AS amount_minor,
    if(currency = 'EUR', 1, reference_fx_rate) AS rate
FROM events_with_fx
WHERE signed_event_amount IS NOT NULL AND event_date IS NOT NULL AND rate IS NOT NULL
