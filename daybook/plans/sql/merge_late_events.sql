WITH arrivals AS (
    FROM event_batches
    WHERE coalesce(
        regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
        AND coalesce(amount, 0) BETWEEN -2147483648 AND 2147483647, false)
      AND lower(event_id) NOT IN (SELECT lower(event_id) FROM event_log)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY lower(event_id))
), merged AS (
    SELECT event_time, amount, false AS is_new FROM event_log
    UNION ALL SELECT event_time, amount, true FROM arrivals
)
SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) AS rows_after, coalesce(sum(amount), 0)::BIGINT AS amount_after
FROM merged
GROUP BY ALL
