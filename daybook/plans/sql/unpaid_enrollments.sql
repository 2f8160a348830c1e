WITH enrolments AS (
    SELECT user_id, course_id, min(event_time) AS enrolled_at,
           coalesce(nullif(discount_price, 0), price) AS amount_due
    FROM event_log JOIN courses USING (course_id)
    WHERE event_type = 'enroll' AND NOT is_free
    GROUP BY user_id, course_id, amount_due
)
SELECT n.*, count(*) FILTER (e.event_type = 'error') AS errors_after
FROM enrolments n
JOIN event_log e
  ON e.user_id = n.user_id AND e.course_id = n.course_id AND e.event_time >= n.enrolled_at
GROUP BY ALL
HAVING count(*) FILTER (e.event_type = 'purchase') = 0
