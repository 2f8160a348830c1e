SELECT user_id, event_id, event_type, event_time,
       row_number() OVER history AS seq,
       lag(event_type) OVER history AS prev_type,
       epoch_us(event_time) - lag(epoch_us(event_time)) OVER history AS gap_us
FROM event_log
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_id, event_type)
