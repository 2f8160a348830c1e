WITH users AS (
    SELECT user_id, count(*) AS events FROM event_log GROUP BY ALL
), lookups AS (
    (SELECT 'most' AS lookup, user_id FROM users ORDER BY events DESC, user_id LIMIT 1)
    UNION ALL
    (SELECT 'fewest', user_id FROM users ORDER BY events, user_id LIMIT 1)
)
SELECT lookup, event_log.*, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS event_date
FROM event_log JOIN lookups USING (user_id)
