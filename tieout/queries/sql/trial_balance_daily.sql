WITH days AS (
    SELECT account_code, posting_date, count(*) AS line_count, sum(ifnull(debit_eur_minor, 0)) * 0.01 AS dr,
        sum(ifnull(credit_eur_minor, 0)) * 0.01 AS cr
    FROM journal_lines WHERE journal_status = 'POSTED' AND posting_date IS NOT NULL GROUP BY ALL
)
SELECT account_code, posting_date, line_count, opening::DECIMAL(18,2) AS opening_balance_eur,
    dr::DECIMAL(18,2) AS debit_amount_eur, cr::DECIMAL(18,2) AS credit_amount_eur,
    (opening + dr - cr)::DECIMAL(18,2) AS closing_balance_eur
FROM days d, LATERAL (
    SELECT ifnull(sum(e.dr - e.cr), 0) AS opening FROM days e
    WHERE e.account_code IS NOT DISTINCT FROM d.account_code AND e.posting_date < d.posting_date
)
