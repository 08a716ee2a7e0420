WITH months AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, currency, count(*) AS capture_count,
        sum(event_amount_eur)::DECIMAL(18,2) AS reference_amount_eur,
        sum(settlement_gross_eur_amount)::DECIMAL(18,2) AS provider_gross_eur,
        sum(settlement_fee_eur_amount)::DECIMAL(18,2) AS fee_amount_eur,
        sum(event_amount_eur - settlement_gross_eur_amount)::DECIMAL(18,2) AS spread_cost_eur,
        ((spread_cost_eur + fee_amount_eur) * 100)::HUGEINT AS part, (reference_amount_eur * 100)::HUGEINT AS whole
    FROM event_settlement_mapping
    WHERE event_type = 'CAPTURE' AND settlement_item_count = 1
        AND event_amount_eur + settlement_gross_eur_amount + settlement_fee_eur_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (part, whole),
    (sign(part * whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) * 0.01)::DECIMAL(18,2)
        AS total_cost_bps
FROM months
