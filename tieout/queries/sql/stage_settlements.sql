SELECT settlement_id, settlement_date, settlement_currency, gross_amount, fee_amount, net_payout_amount,
    settlement_status, bank_reference, created_at, _loaded_at, _batch_id
FROM settlement_bank_context
