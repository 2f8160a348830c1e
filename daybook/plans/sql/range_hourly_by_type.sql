SELECT range_id, time_bucket(INTERVAL 1 HOUR, event_time) AS time, event_type AS metric,
       count(*) AS value
FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY ALL
