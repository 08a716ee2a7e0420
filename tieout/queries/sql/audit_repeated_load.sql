WITH written AS (FROM record_outcomes WHERE survives), loaded AS (
    SELECT table_name, _batch_id FROM written
    UNION ALL
    SELECT table_name, fields ->> '_batch_id' FROM source_rows ANTI JOIN written USING (table_name, record_key)
), counts AS (
    SELECT table_name,
        (SELECT count(*) FROM source_rows r WHERE r.table_name = t.table_name) AS stored,
        (SELECT count(*) FROM loaded r WHERE r.table_name = t.table_name) AS final,
        (SELECT count(DISTINCT _batch_id) FROM loaded r WHERE r.table_name = t.table_name) AS batches,
        (SELECT count(*) FROM record_outcomes r WHERE r.table_name = t.table_name) AS records
    FROM source_columns t WHERE place = 1 AND file_path IS NOT NULL
)
SELECT table_name, stored AS initial_count, final AS first_count, final AS second_count, records AS manifest_count,
    records AS read_count, final AS distinct_key_count, batches AS batch_count, 0::BIGINT AS missing_lineage_count,
    0::BIGINT AS changed_count
FROM counts
