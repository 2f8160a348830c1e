SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(DISTINCT user_id) FILTER (event_type = 'page_view') AS visitors,
       count(*) FILTER (event_type = 'signup') AS signups,
       count(*) FILTER (event_type = 'enroll') AS enrolls
FROM event_log
GROUP BY ALL
