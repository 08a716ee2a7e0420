WITH centred AS (
    SELECT financial_event_id, currency, psp_fx_rate_variance_ratio,
        quantile_disc(psp_fx_rate_variance_ratio, 0.5) OVER (PARTITION BY currency) AS median_ratio
    FROM event_settlement_mapping WHERE psp_fx_rate_variance_ratio IS NOT NULL
)
SELECT *,
    (quantile_disc(abs(psp_fx_rate_variance_ratio - median_ratio), 0.5) OVER (PARTITION BY currency))::DECIMAL(18,8)
        AS deviation_ratio,
    abs(psp_fx_rate_variance_ratio) > 0.03 AS is_fx_rate_outlier
FROM centred
QUALIFY abs(psp_fx_rate_variance_ratio - median_ratio) > greatest(5 * deviation_ratio, 0.0001)
