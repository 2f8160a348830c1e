WITH days AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
           count(*) FILTER (event_type = 'error') AS errors, count(*) AS total
    FROM event_log
    GROUP BY ALL
)
SELECT *, ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0 AS error_rate_pct
FROM days
ORDER BY day
