SELECT settlement_item_id, settlement_id, financial_event_id,
    round(transaction_amount_minor * psp_fx_rate)::BIGINT * if(event_type = 'CAPTURE', 1, -1) AS expected_gross_minor,
    if(event_type = 'CAPTURE', round(abs(settlement_gross_eur_minor) * 0.029) + 30, 0)::BIGINT AS expected_fee_minor,
    settlement_gross_eur_minor - expected_gross_minor AS gross_gap_minor,
    fee_eur_minor - expected_fee_minor AS fee_gap_minor,
    settlement_net_eur_minor - settlement_gross_eur_minor + fee_eur_minor AS net_gap_minor
FROM settlement_items JOIN financial_events USING (financial_event_id)
WHERE event_type IN ('CAPTURE', 'REFUND', 'CHARGEBACK')
    AND (gross_gap_minor, fee_gap_minor, net_gap_minor) IS DISTINCT FROM (0, 0, 0)
