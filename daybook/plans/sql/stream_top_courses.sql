WITH sales AS (
    SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, course_id, title, category,
           count(*) AS purchase_cnt, sum(amount)::BIGINT AS revenue
    FROM event_log JOIN courses USING (course_id)
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST, course_id)::INTEGER
           AS rank,
       * EXCLUDE (day)
FROM sales
QUALIFY rank <= 10
