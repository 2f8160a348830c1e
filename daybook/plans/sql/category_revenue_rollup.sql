WITH payments AS (
    SELECT *, date_trunc('week', event_time AT TIME ZONE 'Asia/Seoul')::DATE AS week
    FROM event_log JOIN courses USING (course_id)
    WHERE event_type IN ('purchase', 'refund')
)
SELECT ['week_category', 'week', 'category', 'total'][grouping(week, category) + 1] AS level,
       week, category,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount,
       coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refund_amount,
       purchase_amount - refund_amount AS net_amount
FROM payments
GROUP BY CUBE (week, category)
HAVING count(*) > 0
