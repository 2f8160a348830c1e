WITH history AS (
    SELECT event_time, event_type, user_id, amount, false AS is_delivered FROM event_log
    UNION ALL
    SELECT event_time, event_type, user_id, amount, true FROM event_batches
    WHERE coalesce(
        regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
        AND coalesce(amount, 0) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, coalesce(sum(amount), 0)::BIGINT AS amount_sum,
       bool_or(bool_or(is_delivered)) OVER (PARTITION BY day) AS refreshed
FROM history
GROUP BY day, event_type
