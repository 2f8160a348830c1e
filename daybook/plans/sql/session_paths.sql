WITH steps AS (
    SELECT session_id, user_id, event_time, event_id,
           CASE WHEN event_type <> 'page_view' THEN event_type
                WHEN course_id IS NULL THEN 'home' ELSE 'course' END AS step
    FROM event_log
    WHERE event_type <> 'refund'
), turns AS (
    FROM steps
    QUALIFY step IS DISTINCT FROM
        lag(step) OVER (PARTITION BY session_id, user_id ORDER BY event_time, event_id, step)
), paths AS (
    SELECT string_agg(step, '>' ORDER BY event_time, event_id, step) AS path
    FROM turns
    GROUP BY session_id, user_id
), counts AS (
    SELECT path, count(*) AS sessions, sum(count(*)) OVER () AS total FROM paths GROUP BY 1
)
SELECT path, sessions, ((20000 * sessions + total) // nullif(2 * total, 0)) / 100.0 AS pct
FROM counts
