WITH types AS (
    SELECT event_type, count(*) AS cnt, sum(count(*)) OVER () AS total FROM event_log GROUP BY 1
), users AS (
    SELECT user_id, count(*) AS cnt FROM event_log GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
), days AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE::VARCHAR AS day,
           count(*) FILTER (event_type = 'error') AS errors, count(*) AS total,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS bought,
           coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refunded
    FROM event_log
    GROUP BY ALL
), visitors AS (
    SELECT min(event_time) AS first_seen FROM event_log WHERE event_type = 'page_view'
    GROUP BY user_id
), sales AS (
    SELECT course_id, count(*) AS cnt, sum(amount)::BIGINT AS revenue
    FROM event_log SEMI JOIN courses USING (course_id)
    WHERE event_type = 'purchase'
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, course_id LIMIT 10
), whole_numbers (analysis, row_key, measure, value) AS (
    SELECT 'type_share', event_type, 'cnt', cnt FROM types
    UNION ALL SELECT 'top_users', user_id, 'event_cnt', cnt FROM users
    UNION ALL SELECT 'hours', hour(event_time AT TIME ZONE 'Asia/Seoul')::VARCHAR, 'cnt', count(*)
              FROM event_log GROUP BY 2
    UNION ALL SELECT 'error_rate', day, 'errors', errors FROM days
    UNION ALL SELECT 'error_rate', day, 'total', total FROM days
    UNION ALL SELECT 'revenue', day, 'purchase_amount', bought FROM days
    UNION ALL SELECT 'revenue', day, 'refund_amount', refunded FROM days
    UNION ALL SELECT 'revenue', day, 'net_amount', bought - refunded FROM days
    UNION ALL SELECT 'new_visitors', (first_seen AT TIME ZONE 'Asia/Seoul')::DATE::VARCHAR,
                     'new_visitors', count(*)
              FROM visitors GROUP BY 2
    UNION ALL SELECT 'top_courses', course_id, 'purchase_cnt', cnt FROM sales
    UNION ALL SELECT 'top_courses', course_id, 'revenue', revenue FROM sales
), rates (analysis, row_key, measure, value) AS (
    SELECT 'type_share', event_type, 'pct', ((2000 * cnt + total) // nullif(2 * total, 0)) / 10.0
    FROM types
    UNION ALL
    SELECT 'error_rate', day, 'error_rate_pct',
           ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0
    FROM days
)
SELECT * REPLACE (value::DECIMAL(38, 2) AS value) FROM whole_numbers
UNION ALL
SELECT * REPLACE (value::DECIMAL(38, 2) AS value) FROM rates
