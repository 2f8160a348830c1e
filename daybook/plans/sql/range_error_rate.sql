WITH counts AS (
    SELECT range_id, count(*) FILTER (event_type = 'error') AS errors, count(event_time) AS total
    FROM dashboard_ranges LEFT JOIN event_log ON event_time BETWEEN range_start AND range_end
    GROUP BY ALL
)
SELECT range_id, ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0 AS error_rate_pct,
       CASE WHEN error_rate_pct >= 5 THEN 'red'
            WHEN error_rate_pct >= 2 THEN 'yellow'
            WHEN error_rate_pct < 2 THEN 'green' END AS status
FROM counts
