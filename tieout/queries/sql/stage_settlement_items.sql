SELECT settlement_item_id, settlement_id, financial_event_id, transaction_currency,
    (COLUMNS('^(.+?)(?:_amount)?_minor$') * 0.01)::DECIMAL(18,2) AS "\1_amount", psp_fx_rate, _loaded_at, _batch_id
FROM settlement_items
