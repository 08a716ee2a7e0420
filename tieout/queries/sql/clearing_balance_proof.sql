WITH payouts AS (
    SELECT settlement_id AS id, coalesce(gross_amount_minor, 0) * 0.01 AS gross FROM settlements
    WHERE settlement_date <= DATE '2026-01-31'
), moves AS (
    SELECT financial_event_id AS id, coalesce(signed_event_amount_eur, 0) AS worth FROM events_with_fx
    WHERE event_date <= DATE '2026-01-31'
), paid AS (
    SELECT *, coalesce(settlement_gross_eur_minor, 0) * 0.01 AS amount FROM settlement_items
    WHERE settlement_id IN (SELECT id FROM payouts)
), booked AS (
    SELECT journal_line_id, source_reference_type AS kind, source_reference AS owner,
        (coalesce(debit_eur_minor, 0) - coalesce(credit_eur_minor, 0)) * 0.01 AS amount
    FROM journal_lines WHERE journal_status = 'POSTED' AND account_code = '1200' AND posting_date <= DATE '2026-01-31'
), causes(cause, entity_id, amount) AS (
    SELECT if(EXISTS (SELECT 1 FROM paid WHERE financial_event_id = id), 'VALUATION_GAP', 'IN_TRANSIT'), id,
        worth - (SELECT coalesce(sum(amount), 0) FROM paid WHERE financial_event_id = id)
    FROM moves
    UNION ALL
    SELECT 'EVENT_POSTING_GAP', id,
        (SELECT coalesce(sum(amount), 0) FROM booked WHERE kind = 'FINANCIAL_EVENT' AND owner = id) - worth
    FROM moves
    UNION ALL
    SELECT 'HEADER_GAP', id, (SELECT coalesce(sum(amount), 0) FROM paid WHERE settlement_id = id) - gross FROM payouts
    UNION ALL
    SELECT 'PAYOUT_POSTING_GAP', id,
        (SELECT coalesce(sum(amount), 0) FROM booked WHERE kind = 'SETTLEMENT' AND owner = id) + gross
    FROM payouts
    UNION ALL
    SELECT 'UNMATCHED_ITEM', settlement_item_id, -amount FROM paid ANTI JOIN moves ON financial_event_id = id
    UNION ALL
    SELECT 'UNMATCHED_POSTING', journal_line_id, amount FROM booked
    ANTI JOIN moves ON kind = 'FINANCIAL_EVENT' AND owner = moves.id
    ANTI JOIN payouts ON kind = 'SETTLEMENT' AND owner = payouts.id
)
SELECT cause, entity_id, amount::DECIMAL(18, 2) AS amount_eur FROM causes WHERE amount <> 0
