WITH signups AS (
    SELECT user_id, min(event_time) AS signed_up FROM event_log WHERE event_type = 'signup'
    GROUP BY ALL
), users AS (
    SELECT user_id, signed_up, bool_or(event_type = 'enroll') AS has_enrolled,
           epoch_us(min(event_time) FILTER (event_type = 'purchase')) - epoch_us(signed_up)
               AS waited
    FROM signups JOIN event_log USING (user_id)
    WHERE event_time >= signed_up
    GROUP BY 1, 2
)
SELECT (signed_up AT TIME ZONE 'Asia/Seoul')::DATE AS signup_day, count(*) AS signups,
       count(*) FILTER (has_enrolled) AS enrolled, count(waited) AS purchased,
       (list(waited ORDER BY waited) FILTER (waited IS NOT NULL))[(count(waited) + 1) // 2]
           AS median_purchase_us
FROM users
GROUP BY 1
