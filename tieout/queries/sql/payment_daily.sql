WITH captures AS (
    SELECT *, capture_reconciliation_status AS state, ifnull(capture_amount_eur, 0) AS eur
    FROM payment_reconciliation JOIN capture_status USING (capture_id)
    WHERE capture_date <= DATE '2026-01-31'
), days AS (
    SELECT capture_date AS business_date, product_id, capture_currency AS currency, count(*) AS capture_count,
        sum(ifnull(c.capture_amount, 0))::DECIMAL(18,2) AS capture_amount,
        sum(eur)::DECIMAL(18,2) AS valued_capture_amount_eur,
        count(*) - count(capture_amount_eur) AS unvalued_capture_count,
        sum(c.refund_amount)::DECIMAL(18,2) AS refund_amount,
        sum(ifnull(refund_amount_eur, 0))::DECIMAL(18,2) AS valued_refund_amount_eur,
        sum(c.chargeback_amount)::DECIMAL(18,2) AS chargeback_amount,
        sum(ifnull(chargeback_amount_eur, 0))::DECIMAL(18,2) AS valued_chargeback_amount_eur,
        sum(ifnull(net_capture_amount, 0))::DECIMAL(18,2) AS net_payment_amount,
        sum(ifnull(net_capture_amount_eur, 0))::DECIMAL(18,2) AS valued_net_payment_amount_eur,
        count(*) FILTER (state = 'RECONCILED') AS reconciled_capture_count,
        count(*) FILTER (state = 'PENDING') AS pending_capture_count,
        count(*) FILTER (state = 'OPEN_BREAK') AS open_break_capture_count,
        count(*) FILTER (state = 'EXCLUDED') AS excluded_capture_count,
        sum(if(state = 'RECONCILED', eur, 0))::DECIMAL(18,2) AS reconciled_capture_amount_eur,
        sum(if(state = 'PENDING', eur, 0))::DECIMAL(18,2) AS pending_capture_amount_eur,
        sum(if(state = 'OPEN_BREAK', eur, 0))::DECIMAL(18,2) AS open_break_capture_amount_eur,
        sum(if(state = 'EXCLUDED', eur, 0))::DECIMAL(18,2) AS excluded_capture_amount_eur,
        (reconciled_capture_amount_eur * 100)::HUGEINT AS part, (valued_capture_amount_eur * 100)::HUGEINT AS whole
    FROM captures c GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (part, whole),
    (sign(part * whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        * 0.000001)::DECIMAL(18,6) AS amount_reconciliation_rate
FROM days
