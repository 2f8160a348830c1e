WITH dated AS (
    SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day FROM event_log
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
)
SELECT strftime(day, 'events_%Y%m%d') AS name, count(event_id) AS live_rows,
       count(event_id) AS archive_rows, coalesce(sum(amount), 0)::BIGINT AS archive_amount,
       (SELECT count(*) FROM courses) AS course_rows
FROM calendar LEFT JOIN dated USING (day)
WHERE NOT EXISTS (
    FROM event_log
    WHERE NOT coalesce(
        regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
        AND coalesce(amount, 0) BETWEEN -2147483648 AND 2147483647, false)
)
GROUP BY day
