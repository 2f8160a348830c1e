WITH live AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, count(*) AS n
    FROM event_log
    GROUP BY ALL
), differing AS (
    SELECT DISTINCT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day
    FROM ((FROM event_log EXCEPT ALL FROM event_archive)
          UNION ALL (FROM event_archive EXCEPT ALL FROM event_log))
)
SELECT day,
       CASE WHEN day > max(day) OVER () - 7 THEN 'hot'
            WHEN differing.day IS NULL THEN 'dropped' ELSE 'blocked' END AS outcome,
       n AS rows_before, if(outcome = 'dropped', 0, n) AS rows_after
FROM live LEFT JOIN differing USING (day)
