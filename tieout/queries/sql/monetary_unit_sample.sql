WITH population AS (
    SELECT financial_event_id, event_at, event_amount_eur,
        (sum(event_amount_eur) OVER (ORDER BY event_at, financial_event_id))::DECIMAL(18,2) AS cumulative_amount_eur
    FROM events_with_fx WHERE event_type = 'CAPTURE' AND event_date <= DATE '2026-01-31' AND event_amount_eur > 0
), points AS (
    SELECT (((2 * k - 1) * (SELECT sum(event_amount_eur) * 100 FROM population)::HUGEINT + 399) // 400) * 0.01 AS point
    FROM generate_series(1, 200) numbers(k)
)
SELECT population.*, count(*) AS hit_count
FROM points ASOF JOIN population ON point <= cumulative_amount_eur
GROUP BY ALL
