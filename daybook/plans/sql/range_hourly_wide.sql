SELECT range_id, time_bucket(INTERVAL 1 HOUR, event_time) AS time,
       nullif(count(*) FILTER (event_type = 'page_view'), 0) AS page_view,
       nullif(count(*) FILTER (event_type = 'signup'), 0) AS signup,
       nullif(count(*) FILTER (event_type = 'enroll'), 0) AS enroll,
       nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchase,
       nullif(count(*) FILTER (event_type = 'refund'), 0) AS refund,
       nullif(count(*) FILTER (event_type = 'error'), 0) AS error
FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY 1, 2
