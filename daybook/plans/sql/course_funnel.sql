WITH views AS (
    SELECT user_id, course_id, min(event_time) AS reached
    FROM event_log WHERE event_type = 'page_view' AND course_id IS NOT NULL
    GROUP BY ALL
), enrolls AS (
    SELECT user_id, course_id, min(event_time) AS reached
    FROM event_log JOIN views USING (user_id, course_id)
    WHERE event_type = 'enroll' AND event_time > views.reached
    GROUP BY ALL
), purchases AS (
    SELECT user_id, course_id, min(event_time) AS reached
    FROM event_log JOIN enrolls USING (user_id, course_id)
    WHERE event_type = 'purchase' AND event_time > enrolls.reached
    GROUP BY ALL
), refunds AS (
    SELECT user_id, course_id, min(event_time) AS reached
    FROM event_log JOIN purchases USING (user_id, course_id)
    WHERE event_type = 'refund' AND event_time > purchases.reached
    GROUP BY ALL
), counts AS (
    SELECT course_id, count(*) AS viewed, count(enrolls.reached) AS enrolled,
           count(purchases.reached) AS purchased, count(refunds.reached) AS refunded
    FROM views
    LEFT JOIN enrolls USING (user_id, course_id)
    LEFT JOIN purchases USING (user_id, course_id)
    LEFT JOIN refunds USING (user_id, course_id)
    GROUP BY ALL
)
SELECT *,
       ((20000 * enrolled + viewed) // nullif(2 * viewed, 0)) / 100.0 AS enroll_pct,
       ((20000 * purchased + enrolled) // nullif(2 * enrolled, 0)) / 100.0 AS purchase_pct,
       ((20000 * refunded + purchased) // nullif(2 * purchased, 0)) / 100.0 AS refund_pct
FROM counts
