WITH RECURSIVE days AS (
    SELECT eligible_date, sum(settlement_net_eur_minor) AS net, row_number() OVER (ORDER BY eligible_date) AS n
    FROM price_settlement_items GROUP BY eligible_date
), walk AS (
    SELECT n, eligible_date, eligible_date AS first_eligible_date, net AS carried FROM days WHERE n = 1
    UNION ALL
    SELECT d.n, d.eligible_date, if(carried > 0, d.eligible_date, first_eligible_date), least(carried, 0) + net
    FROM walk w JOIN days d ON d.n = w.n + 1
)
SELECT max(eligible_date) FILTER (carried > 0) AS settlement_date, first_eligible_date, count(*) AS item_count,
    sum(settlement_gross_eur_minor)::BIGINT AS gross_amount_minor, sum(fee_eur_minor)::BIGINT AS fee_amount_minor,
    sum(settlement_net_eur_minor)::BIGINT AS net_payout_minor
FROM walk JOIN price_settlement_items USING (eligible_date)
GROUP BY first_eligible_date
