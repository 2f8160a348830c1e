WITH counts AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, event_type, count(*) AS events
    FROM event_log
    GROUP BY ALL
), calendar AS (
    SELECT day::DATE AS day,
           unnest(['page_view', 'signup', 'enroll', 'purchase', 'refund', 'error']) AS event_type
    FROM (SELECT unnest(range(min(day), max(day), INTERVAL 1 DAY)) AS day FROM counts)
), compared AS (
    SELECT day, event_type, coalesce(events, 0) AS events,
           if(count(*) OVER week = 7, median(coalesce(events, 0)) OVER week, NULL)::BIGINT
               AS expected
    FROM calendar LEFT JOIN counts USING (day, event_type)
    WINDOW week AS (PARTITION BY event_type ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN expected IS NULL THEN 'unknown'
               WHEN events = 0 AND expected > 0 THEN 'missing'
               WHEN events < expected / 2 THEN 'low'
               WHEN events > expected * 2 THEN 'high'
               ELSE 'normal' END AS status
FROM compared
