WITH counts AS (
    SELECT event_type, count(*) AS cnt, sum(count(*)) OVER () AS total FROM event_log GROUP BY 1
)
SELECT event_type, cnt, ((2000 * cnt + total) // nullif(2 * total, 0)) / 10.0 AS pct
FROM counts
ORDER BY cnt DESC, event_type
