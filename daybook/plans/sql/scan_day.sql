SELECT *
FROM event_log
WHERE (event_time AT TIME ZONE 'Asia/Seoul')::DATE
      = (SELECT (max(event_time) AT TIME ZONE 'Asia/Seoul')::DATE - 1 FROM event_log)
ORDER BY event_time, event_id
