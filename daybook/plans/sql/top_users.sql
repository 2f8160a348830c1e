SELECT user_id, count(*) AS event_cnt FROM event_log GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
