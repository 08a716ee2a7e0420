SELECT * EXCLUDE (_loaded_at) FROM financial_events
UNION ALL
SELECT * EXCLUDE (is_accepted, origin) FROM delivered_events WHERE is_accepted
QUALIFY row_number() OVER (PARTITION BY financial_event_id ORDER BY origin) = 1
