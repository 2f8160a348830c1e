SELECT session_id, user_id, min(event_time) AS started_at,
       epoch_us(max(event_time)) - epoch_us(min(event_time)) AS duration_us,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'enroll') AS enrolls,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'error') AS errors,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount
FROM event_log
WHERE event_type <> 'refund'
GROUP BY ALL
