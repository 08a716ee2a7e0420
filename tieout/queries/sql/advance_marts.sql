SELECT exception_id, as_of_date, age_days, severity, original_status, waived.exception_status, waiver_id
FROM reconciliation_exceptions
JOIN apply_exception_waivers AS waived USING (exception_id)
