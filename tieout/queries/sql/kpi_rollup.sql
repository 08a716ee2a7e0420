WITH levels AS (
    SELECT ['MONTH_FAMILY', 'MONTH', 'FAMILY', 'TOTAL'][grouping(month_start, product_family) + 1] AS rollup_level,
        month_start, product_family, count(*) AS daily_row_count,
        count(*) FILTER (amount_reconciliation_rate < 1) AS below_full_rate_count,
        coalesce(sum(capture_count), 0)::BIGINT AS capture_count,
        coalesce(sum(unvalued_capture_count), 0)::BIGINT AS unvalued_capture_count,
        coalesce(sum(exception_count), 0)::BIGINT AS exception_count,
        coalesce(sum(valued_capture_amount_eur) * 100, 0)::HUGEINT AS whole,
        coalesce(sum(reconciled_capture_amount_eur) * 100, 0)::HUGEINT AS part
    FROM (SELECT *, date_trunc('month', business_date)::DATE AS month_start FROM finance_daily)
    GROUP BY CUBE (month_start, product_family)
)
SELECT * EXCLUDE (whole, part), (whole * 0.01)::DECIMAL(18,2) AS valued_capture_amount_eur,
    (part * 0.01)::DECIMAL(18,2) AS reconciled_capture_amount_eur,
    (sign(part * whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        * 0.000001)::DECIMAL(18,6) AS amount_reconciliation_rate
FROM levels
