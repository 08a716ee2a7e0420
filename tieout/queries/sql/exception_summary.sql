SELECT exception_code, exception_status, severity, count(*) AS exception_count,
    sum(ifnull(exception_amount_eur, 0))::DECIMAL(18,2) AS exception_amount_eur
FROM reconciliation_exceptions GROUP BY ALL
