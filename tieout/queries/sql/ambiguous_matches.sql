WITH matches(entity_type, entity_id, finding, match_id) AS (
    SELECT 'FINANCIAL_EVENT', financial_event_id, 'SEVERAL_ITEMS', settlement_item_id FROM settlement_items
    UNION
    SELECT 'FINANCIAL_EVENT', financial_event_id, 'SEVERAL_SETTLEMENTS', settlement_id
    FROM settlement_items WHERE settlement_id IS NOT NULL
    UNION
    SELECT 'SETTLEMENT', settlement_id, 'SEVERAL_RECEIPTS', bank_transaction_id
    FROM settlements JOIN bank_receipts ON payment_reference = bank_reference
    UNION
    SELECT source_reference_type, source_reference, 'SEVERAL_POSTINGS', journal_entry_id
    FROM journal_entries WHERE journal_status = 'POSTED'
)
SELECT entity_type, entity_id, finding, count(*) AS match_count, min(match_id) AS first_match_id,
    max(match_id) AS last_match_id
FROM matches
WHERE (entity_type = 'FINANCIAL_EVENT' AND entity_id IN (SELECT financial_event_id FROM financial_events))
    OR (entity_type = 'SETTLEMENT' AND entity_id IN (SELECT settlement_id FROM settlements))
GROUP BY ALL HAVING match_count > 1
