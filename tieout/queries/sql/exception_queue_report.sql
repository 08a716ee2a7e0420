SELECT row_number() OVER (
        ORDER BY list_position(['CRITICAL', 'WARNING', 'INFO'], severity), exception_code, business_date,
            entity_type, entity_id
    ) AS row_no,
    * EXCLUDE (as_of_date, product_family, _loaded_at, _batch_id)
FROM reconciliation_exceptions
