WITH judged AS (
    SELECT batch_id, true AS is_event, coalesce(
        regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
        AND coalesce(amount, 0) BETWEEN -2147483648 AND 2147483647, false) AS is_valid
    FROM event_batches
    UNION ALL
    SELECT batch_id, false, coalesce(
        course_id IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
        AND is_free IS NOT NULL AND price BETWEEN -2147483648 AND 2147483647
        AND coalesce(discount_price, 0) BETWEEN -2147483648 AND 2147483647, false)
    FROM course_batches
), verdicts AS (
    SELECT batch_id, count(*) FILTER (is_event) AS event_rows,
           count(*) FILTER (NOT is_event) AS course_rows,
           count(*) FILTER (NOT is_valid) AS bad_rows,
           bool_and(is_valid) AS accepted
    FROM judged
    GROUP BY ALL
), winners AS (
    SELECT arg_min(batch_id, row_id) AS batch_id
    FROM course_batches JOIN verdicts USING (batch_id) ANTI JOIN courses USING (course_id)
    WHERE accepted
    GROUP BY course_id
)
SELECT *, if(accepted, event_rows, 0) AS events_added,
       (SELECT count(*) FROM winners WHERE winners.batch_id = verdicts.batch_id) AS courses_added
FROM verdicts
