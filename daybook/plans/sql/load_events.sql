SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS event_date
FROM (FROM event_log UNION ALL FROM event_archive WHERE NOT EXISTS (FROM event_log))
