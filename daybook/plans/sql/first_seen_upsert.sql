WITH views AS (
    SELECT user_id, event_time, event_time AS archived FROM event_archive
    WHERE event_type = 'page_view'
    UNION ALL
    SELECT user_id, event_time, NULL FROM event_log WHERE event_type = 'page_view'
)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       CASE WHEN count(archived) = 0 THEN 'inserted'
            WHEN first_seen = min(archived) AND last_seen = max(archived) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM views
GROUP BY user_id
