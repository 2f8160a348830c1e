WITH covered AS (
    SELECT event_type,
           time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM event_log
), windows AS (
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
           count(*) FILTER (event_type = 'error') AS errors, count(*) AS total,
           ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0 AS error_rate_pct
    FROM covered
    GROUP BY window_start
)
SELECT *, if(error_rate_pct >= 5, 'red', 'yellow') AS status FROM windows WHERE error_rate_pct >= 2
