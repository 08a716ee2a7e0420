SELECT business_date, product_id, currency, count(*) AS exception_count,
    count(*) FILTER (state = 'PENDING') AS pending_exception_count,
    count(*) FILTER (state = 'OPEN_BREAK') AS open_break_exception_count,
    count(*) FILTER (state = 'RESOLVED') AS resolved_exception_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_exception_count,
    count(*) FILTER (severity = 'WARNING') AS warning_exception_count,
    count(*) FILTER (severity = 'INFO') AS info_exception_count,
    sum(eur)::DECIMAL(18,2) AS gross_exception_amount_eur,
    sum(if(state = 'OPEN_BREAK', eur, 0))::DECIMAL(18,2) AS open_break_exception_amount_eur,
    sum(if(state = 'PENDING', eur, 0))::DECIMAL(18,2) AS pending_exception_amount_eur
FROM (SELECT *, exception_status AS state, ifnull(exception_amount_eur, 0) AS eur FROM reconciliation_exceptions)
GROUP BY ALL
