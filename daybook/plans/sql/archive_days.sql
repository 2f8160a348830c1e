WITH live AS (
    SELECT strftime(event_time AT TIME ZONE 'Asia/Seoul', 'events_%Y%m%d') AS name, * FROM event_log
), archived AS (
    SELECT strftime(event_time AT TIME ZONE 'Asia/Seoul', 'events_%Y%m%d') AS name, *
    FROM event_archive
)
SELECT * FROM live UNION ALL SELECT * FROM archived ANTI JOIN live USING (name)
