WITH families AS (
    SELECT c.*,
        coalesce(list(k) FILTER (k.event_type = 'REFUND'), []) AS refunds,
        coalesce(list(k) FILTER (k.event_type = 'CHARGEBACK'), []) AS disputes,
        min(k.event_at) AS first_at, max(k.event_at) AS last_at, sum(k.signed_event_amount) AS taken_back
    FROM events_with_fx c
    LEFT JOIN events_with_fx k
        ON k.original_capture_id = c.financial_event_id AND k.event_type IN ('REFUND', 'CHARGEBACK')
    WHERE c.event_type = 'CAPTURE'
    GROUP BY ALL
)
SELECT financial_event_id AS capture_id, payment_attempt_id, invoice_id, event_at AS capture_at,
    event_date AS capture_date, currency, event_amount AS capture_amount, event_amount_eur AS capture_amount_eur,
    reference_fx_rate_date, reference_fx_rate, reference_fx_age_days,
    len(refunds) + len(disputes) AS post_capture_event_count,
    len(refunds) AS refund_event_count,
    coalesce(list_sum([k.event_amount FOR k IN refunds]), 0)::DECIMAL(18,2) AS refund_amount,
    if(list_count([k.event_amount_eur FOR k IN refunds]) = len(refunds),
        coalesce(list_sum([k.event_amount_eur FOR k IN refunds]), 0), NULL)::DECIMAL(18,2) AS refund_amount_eur,
    len(disputes) AS chargeback_event_count,
    coalesce(list_sum([k.event_amount FOR k IN disputes]), 0)::DECIMAL(18,2) AS chargeback_amount,
    if(list_count([k.event_amount_eur FOR k IN disputes]) = len(disputes),
        coalesce(list_sum([k.event_amount_eur FOR k IN disputes]), 0), NULL)::DECIMAL(18,2)
        AS chargeback_amount_eur,
    coalesce(taken_back, 0)::DECIMAL(18,2) AS post_capture_signed_amount,
    (event_amount - refund_amount - chargeback_amount)::DECIMAL(18,2) AS net_capture_amount,
    (event_amount_eur - refund_amount_eur - chargeback_amount_eur)::DECIMAL(18,2) AS net_capture_amount_eur,
    len(refunds) > 0 AS has_refund, len(disputes) > 0 AS has_chargeback,
    first_at AS first_post_capture_event_at, last_at AS last_post_capture_event_at,
    provider_transaction_id, _loaded_at, _batch_id
FROM families
