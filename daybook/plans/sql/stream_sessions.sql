WITH pauses AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                  OVER (PARTITION BY session_id, user_id ORDER BY event_time) AS pause_us
    FROM event_log
    WHERE event_type <> 'refund'
), numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000)
                  OVER (PARTITION BY session_id, user_id ORDER BY event_time) AS visit
    FROM pauses
)
SELECT session_id, user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount
FROM numbered
GROUP BY session_id, user_id, visit
