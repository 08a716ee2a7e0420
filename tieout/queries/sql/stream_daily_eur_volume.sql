SELECT event_date, currency, event_type, count(*) AS event_count, count(*) - count(event_amount_eur) AS unvalued_count,
    sum(ifnull(e.event_amount, 0))::DECIMAL(18,2) AS event_amount, sum(eur)::DECIMAL(18,2) AS signed_event_amount_eur,
    count(*) FILTER (is_late) AS late_count, sum(if(is_late, eur, 0))::DECIMAL(18,2) AS late_amount_eur
FROM (
    SELECT *, ifnull(signed_event_amount_eur, 0) AS eur, _loaded_at::DATE > event_date + 1 AS is_late
    FROM events_with_fx
) e
GROUP BY ALL
