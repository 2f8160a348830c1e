WITH visitors AS (
    SELECT min(event_time) AS first_seen FROM event_log WHERE event_type = 'page_view'
    GROUP BY user_id
)
SELECT (first_seen AT TIME ZONE 'Asia/Seoul')::DATE AS day, count(*) AS new_visitors
FROM visitors
GROUP BY ALL
ORDER BY day
