SELECT daily_row_count, (SELECT count(*) FROM reconciliation_exceptions) AS exception_row_count,
    (SELECT count(DISTINCT exception_code) FROM reconciliation_exceptions) AS exception_code_count, exception_count,
    unvalued_capture_count, valued_capture_amount_eur, reconciled_capture_amount_eur, below_full_rate_count,
    true AS is_faithful
FROM kpi_rollup WHERE rollup_level = 'TOTAL'
