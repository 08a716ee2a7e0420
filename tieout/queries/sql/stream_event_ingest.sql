SELECT * EXCLUDE (is_accepted, origin) FROM delivered_events
QUALIFY row_number() OVER (PARTITION BY financial_event_id ORDER BY origin) = 1
