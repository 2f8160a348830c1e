WITH entries AS (
    FROM event_log WHERE event_type <> 'refund'
    QUALIFY row_number() OVER (PARTITION BY session_id, user_id
                               ORDER BY event_time, event_id, event_type, course_id NULLS FIRST) = 1
), arrivals AS (
    SELECT user_id, first(session_id ORDER BY event_time, event_id, event_type, session_id) AS home
    FROM event_log
    GROUP BY user_id
), refunds AS (
    SELECT p.amount = r.amount AND epoch_us(r.event_time) - epoch_us(p.event_time)
               BETWEEN 3600000000 AND 72 * 3600000000 AS in_order
    FROM event_log r
    LEFT JOIN LATERAL (
        FROM event_log e
        WHERE e.event_type = 'purchase' AND e.user_id = r.user_id AND e.course_id = r.course_id
          AND e.event_time < r.event_time
        ORDER BY e.event_time DESC, e.event_id DESC, e.amount DESC NULLS LAST
        LIMIT 1
    ) p ON true
    WHERE r.event_type = 'refund'
), totals AS (
    SELECT
        (SELECT count(*) FROM entries WHERE event_type <> 'page_view' OR course_id IS NOT NULL)
            AS session_entry,
        (SELECT count(*) - count(DISTINCT user_id) FROM event_log WHERE event_type = 'signup')
            AS repeat_signup,
        (SELECT count(*) FROM event_log JOIN arrivals USING (user_id)
         WHERE event_type = 'signup' AND session_id <> home) AS late_signup,
        (SELECT count(*) - count(DISTINCT (user_id, course_id)) FROM event_log
         WHERE event_type = 'enroll' AND course_id IS NOT NULL) AS repeat_enroll,
        (SELECT count(*) FROM event_log e WHERE event_type = 'enroll' AND NOT EXISTS (
            FROM event_log b
            WHERE b.event_type = 'page_view' AND b.user_id = e.user_id
              AND b.course_id = e.course_id AND b.event_time < e.event_time
        )) AS enroll_without_view,
        (SELECT count(*) FROM event_log e WHERE event_type = 'purchase' AND NOT EXISTS (
            FROM event_log b
            WHERE b.event_type = 'enroll' AND b.user_id = e.user_id
              AND b.course_id = e.course_id AND b.event_time < e.event_time
        )) AS purchase_without_enroll,
        (SELECT count(*) FROM refunds WHERE in_order IS NOT TRUE) AS bad_refund
)
FROM totals UNPIVOT (violations FOR rule IN (COLUMNS(*)))
