WITH counts AS (
    SELECT range_id, event_type, count(*) AS cnt,
           sum(count(*)) OVER (PARTITION BY range_id) AS total
    FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
    GROUP BY 1, 2
)
SELECT * EXCLUDE (total), ((2000 * cnt + total) // (2 * total)) / 10.0 AS pct FROM counts
