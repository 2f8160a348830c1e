WITH sales AS (
    SELECT course_id, count(*) AS purchase_cnt, sum(amount)::BIGINT AS revenue
    FROM event_log WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT course_id, title, category, purchase_cnt, revenue
FROM sales JOIN courses USING (course_id)
ORDER BY revenue DESC NULLS LAST, course_id
LIMIT 10
