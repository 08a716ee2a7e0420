WITH waits AS (
    SELECT currency, event_date, ifnull(signed_event_amount_eur, 0) AS eur, (
        SELECT ifnull(min(settlement_date), DATE '9999-12-31')
        FROM settlement_items i JOIN settlements USING (settlement_id)
        WHERE i.financial_event_id = e.financial_event_id
    ) AS paid_on
    FROM events_with_fx e
), days AS (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-01-31', INTERVAL 1 DAY))::DATE AS backlog_date)
SELECT backlog_date, currency, count(*) FILTER (backlog_date - event_date <= 5) AS pending_count,
    count(*) FILTER (backlog_date - event_date > 5) AS overdue_count,
    sum(if(backlog_date - event_date <= 5, eur, 0))::DECIMAL(18,2) AS pending_amount_eur,
    sum(if(backlog_date - event_date > 5, eur, 0))::DECIMAL(18,2) AS overdue_amount_eur
FROM days JOIN waits ON event_date <= backlog_date AND backlog_date < paid_on
GROUP BY ALL
