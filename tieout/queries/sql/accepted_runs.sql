SELECT run_id FROM verify_deliveries GROUP BY run_id HAVING bool_and(finding = 'OK')
EXCEPT
SELECT run_id FROM parse_rejects
