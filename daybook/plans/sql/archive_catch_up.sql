WITH live AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, count(*) AS n,
           sum(amount)::BIGINT AS amount
    FROM event_log
    GROUP BY ALL
), archived AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, count(*) AS n,
           sum(amount)::BIGINT AS amount
    FROM event_archive
    GROUP BY ALL
), differing AS (
    SELECT DISTINCT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day
    FROM ((FROM event_log EXCEPT ALL FROM event_archive)
          UNION ALL (FROM event_archive EXCEPT ALL FROM event_log))
)
SELECT day,
       CASE WHEN live.n IS NULL THEN 'archive_only'
            WHEN day = max(live.day) OVER () THEN 'open'
            WHEN archived.n IS NULL THEN 'added'
            WHEN differing.day IS NULL THEN 'kept' ELSE 'replaced' END AS action,
       coalesce(if(action IN ('added', 'replaced'), live.n, archived.n), 0) AS archive_rows,
       coalesce(if(action IN ('added', 'replaced'), live.amount, archived.amount), 0)
           AS archive_amount
FROM live FULL JOIN archived USING (day) LEFT JOIN differing USING (day)
