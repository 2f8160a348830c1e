SELECT (first_seen AT TIME ZONE 'Asia/Seoul')::DATE AS day, count(*) AS new_visitors
FROM (SELECT min(event_time) AS first_seen FROM event_log WHERE event_type = 'page_view'
      GROUP BY user_id)
GROUP BY day
