SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS time, event_type AS metric, count(*) AS value
FROM event_log
GROUP BY ALL
