WITH totals AS (
    SELECT count(*) - count(DISTINCT event_id) AS duplicate_event_id,
           count(*) FILTER (e.course_id IS NOT NULL AND c.course_id IS NULL) AS orphan_course,
           count(*) FILTER ((amount IS NULL) = (event_type IN ('purchase', 'refund')))
               AS amount_shape,
           count(*) FILTER ((error_code IS NULL) = (event_type = 'error')) AS error_code_shape,
           count(*) FILTER (e.course_id IS NULL AND event_type IN ('enroll', 'purchase', 'refund')
                            OR e.course_id IS NOT NULL AND event_type = 'signup') AS course_shape,
           count(*) FILTER (event_type = 'purchase' AND c.course_id IS NOT NULL AND (
               is_free OR amount IS DISTINCT FROM coalesce(nullif(discount_price, 0), price)
           )) AS wrong_price
    FROM event_log e LEFT JOIN courses c ON e.course_id = c.course_id
)
FROM totals UNPIVOT (violations FOR rule IN (COLUMNS(*)))
