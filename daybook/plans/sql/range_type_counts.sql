SELECT range_id, event_type, count(*) AS cnt
FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY ALL
