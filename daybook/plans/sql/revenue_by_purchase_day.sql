WITH payments AS (
    SELECT *, (SELECT max(p.event_time) FROM event_log p
               WHERE e.event_type = 'refund' AND p.event_type = 'purchase' AND p.user_id = e.user_id
                 AND p.course_id = e.course_id AND p.event_time < e.event_time) AS bought_at
    FROM event_log e
    WHERE event_type IN ('purchase', 'refund')
), days AS (
    SELECT (coalesce(bought_at, event_time) AT TIME ZONE 'Asia/Seoul')::DATE AS day,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount,
           coalesce(sum(amount) FILTER (bought_at IS NOT NULL), 0)::BIGINT AS matched_refund_amount,
           coalesce(sum(amount) FILTER (event_type = 'refund' AND bought_at IS NULL), 0)::BIGINT
               AS unmatched_refund_amount
    FROM payments
    GROUP BY ALL
)
SELECT *, purchase_amount - matched_refund_amount - unmatched_refund_amount AS kept_amount
FROM days
