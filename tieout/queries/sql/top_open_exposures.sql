SELECT exception_code,
    row_number() OVER (code ORDER BY exception_amount_eur DESC NULLS LAST, business_date, exception_id)::INT
        AS rank_no,
    exception_id, business_date, (DATE '2026-01-31' - business_date)::INT AS open_days, exception_amount_eur,
    (sum(ifnull(exception_amount_eur, 0)) OVER code)::DECIMAL(18,2) AS code_amount_eur
FROM reconciliation_exceptions WHERE exception_status = 'OPEN_BREAK'
WINDOW code AS (PARTITION BY exception_code)
QUALIFY rank_no <= 20
