WITH visitors AS (
    SELECT min(event_time) AS first_seen FROM event_log WHERE event_type = 'page_view'
    GROUP BY user_id
)
SELECT range_id, count(first_seen) AS new_visitors
FROM dashboard_ranges LEFT JOIN visitors ON first_seen BETWEEN range_start AND range_end
GROUP BY ALL
