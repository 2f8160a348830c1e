SELECT hour(event_time AT TIME ZONE 'Asia/Seoul')::INTEGER AS hour_of_day, count(*) AS cnt
FROM event_log
GROUP BY ALL
ORDER BY hour_of_day
