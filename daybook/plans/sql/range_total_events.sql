SELECT range_id, count(event_time) AS total_events
FROM dashboard_ranges LEFT JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY ALL
