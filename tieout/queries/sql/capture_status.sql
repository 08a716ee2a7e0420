SELECT financial_event_id AS capture_id, count(exception_id) AS linked_exception_count,
    count(*) FILTER (exception_status = 'PENDING') AS pending_exception_count,
    count(*) FILTER (exception_status = 'OPEN_BREAK') AS open_break_exception_count,
    count(*) FILTER (exception_status = 'RESOLVED') AS resolved_exception_count,
    count(*) FILTER (exception_status = 'EXCLUDED') AS excluded_exception_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_exception_count,
    -- EXCLUDED, OPEN_BREAK and PENDING take precedence in alphabetical order.
    coalesce(min(nullif(exception_status, 'RESOLVED')), 'RECONCILED') AS capture_reconciliation_status
FROM financial_events LEFT JOIN capture_exception_links l ON l.capture_id = financial_event_id
WHERE event_type = 'CAPTURE'
GROUP BY financial_event_id
