SELECT count(*) AS total, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM event_log
