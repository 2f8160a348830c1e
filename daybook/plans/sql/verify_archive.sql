WITH sides AS (
    SELECT event_time, 'live' AS side FROM event_log
    UNION ALL SELECT event_time, 'archive' FROM event_archive
    UNION ALL SELECT event_time, 'missing' FROM (FROM event_log EXCEPT ALL FROM event_archive)
    UNION ALL SELECT event_time, 'extra' FROM (FROM event_archive EXCEPT ALL FROM event_log)
)
SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
       count(*) FILTER (side = 'live') AS live_rows,
       count(*) FILTER (side = 'archive') AS archive_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'extra') AS extra_rows,
       CASE WHEN archive_rows = 0 THEN 'live_only'
            WHEN live_rows = 0 THEN 'archive_only'
            WHEN missing_rows + extra_rows = 0 THEN 'equal' ELSE 'different' END AS status
FROM sides
GROUP BY 1
