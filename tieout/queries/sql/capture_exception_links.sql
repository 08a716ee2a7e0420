-- Every pair of a capture and an exception that touches it.
WITH captures AS (FROM event_settlement_mapping WHERE event_type = 'CAPTURE'),
reach(capture_id, entity_type, entity_id) AS (
    SELECT financial_event_id, unnest(['CAPTURE', 'FINANCIAL_EVENT', 'INVOICE', 'SETTLEMENT']),
        unnest([financial_event_id, financial_event_id, invoice_id, settlement_id])
    FROM captures
    UNION
    SELECT c.financial_event_id, 'FINANCIAL_EVENT', k.financial_event_id
    FROM captures c JOIN financial_events k ON k.original_capture_id = c.financial_event_id
    WHERE k.event_type IN ('REFUND', 'CHARGEBACK')
)
SELECT DISTINCT capture_id, exception_id, exception_code, exception_status, severity, entity_type, entity_id
FROM reach JOIN reconciliation_exceptions USING (entity_type, entity_id)
