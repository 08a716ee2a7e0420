SELECT s.settlement_id, settlement_date, settlement_currency,
    (gross_amount_minor * 0.01)::DECIMAL(18,2) AS gross_amount, (fee_amount_minor * 0.01)::DECIMAL(18,2) AS fee_amount,
    (net_payout_minor * 0.01)::DECIMAL(18,2) AS net_payout_amount, status AS settlement_status, bank_reference,
    items AS settlement_item_count, events AS settled_financial_event_count,
    (gross * 0.01)::DECIMAL(18,2) AS item_gross_eur_amount, (fee * 0.01)::DECIMAL(18,2) AS item_fee_eur_amount,
    (net * 0.01)::DECIMAL(18,2) AS item_net_eur_amount,
    ((gross_amount_minor - gross) * 0.01)::DECIMAL(18,2) AS gross_header_minus_items_amount,
    ((fee_amount_minor - fee) * 0.01)::DECIMAL(18,2) AS fee_header_minus_items_amount,
    ((net_payout_minor - net) * 0.01)::DECIMAL(18,2) AS net_header_minus_items_amount,
    quoting AS bank_reference_match_count, coalesce(len(receipts), 0) AS eligible_bank_receipt_count,
    if(len(receipts) = 1, receipts[1].bank_transaction_id, NULL) AS bank_transaction_id,
    if(len(receipts) = 1, receipts[1].booking_date, NULL) AS bank_booking_date,
    if(len(receipts) = 1, receipts[1].value_date, NULL) AS bank_value_date,
    if(len(receipts) = 1, receipts[1].amount_minor * 0.01, NULL)::DECIMAL(18,2) AS bank_amount,
    (bank_booking_date - settlement_date)::INT AS bank_delay_days,
    (bank_amount - net_payout_amount)::DECIMAL(18,2) AS bank_minus_settlement_amount,
    created_at, _loaded_at, _batch_id
FROM settlements s,
LATERAL (
    SELECT count(*) AS items, count(DISTINCT financial_event_id) AS events,
        coalesce(sum(settlement_gross_eur_minor), 0) AS gross, coalesce(sum(fee_eur_minor), 0) AS fee,
        coalesce(sum(settlement_net_eur_minor), 0) AS net
    FROM settlement_items i WHERE i.settlement_id = s.settlement_id
),
LATERAL (
    SELECT count(*) AS quoting,
        list(b) FILTER (b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS receipts
    FROM statement_transactions b WHERE b.payment_reference = s.bank_reference
)
