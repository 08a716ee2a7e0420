WITH RECURSIVE reversals AS (FROM financial_events WHERE event_type IN ('REFUND', 'CHARGEBACK')), walk AS (
    SELECT financial_event_id AS origin, original_capture_id AS next_id, [financial_event_id] AS path FROM reversals
    UNION ALL
    SELECT origin, original_capture_id, list_append(path, next_id)
    FROM walk JOIN reversals ON financial_event_id = next_id WHERE NOT list_contains(path, next_id)
)
SELECT origin AS financial_event_id,
    CASE WHEN event_type = 'CAPTURE' THEN 'RESOLVED' WHEN list_contains(path, next_id) THEN 'CYCLE' ELSE 'BROKEN' END
        AS outcome,
    if(outcome = 'RESOLVED', next_id, NULL) AS root_capture_id, if(outcome = 'RESOLVED', len(path), NULL) AS hop_count
FROM walk LEFT JOIN financial_events e ON e.financial_event_id = next_id
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY origin)
