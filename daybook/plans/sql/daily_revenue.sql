WITH days AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount,
           coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refund_amount
    FROM event_log
    GROUP BY ALL
)
SELECT *, purchase_amount - refund_amount AS net_amount FROM days ORDER BY day
