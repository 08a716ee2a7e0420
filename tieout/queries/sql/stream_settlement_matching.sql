SELECT financial_event_id, event_date, settlement_count, settlement_id, settlement_delay_days, CASE settlement_count
    WHEN 0 THEN if(event_date + 5 >= DATE '2026-01-31', 'PENDING', 'MISSING')
    WHEN 1 THEN CASE settlement_delay_days > 5 WHEN true THEN 'LATE' WHEN false THEN 'SETTLED' ELSE 'UNDATED' END
    ELSE 'AMBIGUOUS'
END AS settlement_state
FROM event_settlement_mapping WHERE event_date <= DATE '2026-01-31'
