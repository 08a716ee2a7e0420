WITH RECURSIVE breaks AS (FROM reconciliation_exceptions WHERE exception_status = 'OPEN_BREAK'),
ties AS (
    SELECT exception_id AS a, min(exception_id) OVER (PARTITION BY entity_type, entity_id) AS b FROM breaks
    UNION
    SELECT exception_id, min(exception_id) OVER (PARTITION BY capture_id)
    FROM capture_exception_links WHERE exception_status = 'OPEN_BREAK'
), edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(exception_id, label) AS (
    SELECT exception_id, exception_id FROM breaks
    UNION
    SELECT b, label FROM reached JOIN edges ON a = exception_id WHERE label < b
)
SELECT exception_id, case_id, count(*) OVER same_case AS case_exception_count,
    (sum(ifnull(exception_amount_eur, 0)) OVER same_case)::DECIMAL(18,2) AS case_amount_eur
FROM breaks JOIN (SELECT exception_id, min(label) AS case_id FROM reached GROUP BY ALL) USING (exception_id)
WINDOW same_case AS (PARTITION BY case_id)
