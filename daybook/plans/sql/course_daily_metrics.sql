WITH dated AS (
    SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day
    FROM event_log JOIN courses USING (course_id)
), marked AS (
    SELECT *, min(day) FILTER (event_type = 'page_view') OVER (PARTITION BY user_id, course_id)
                  AS first_day
    FROM dated
)
SELECT day, course_id, category,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(DISTINCT user_id) FILTER (event_type = 'page_view') AS visitors,
       count(DISTINCT user_id) FILTER (day = first_day) AS new_visitors,
       count(*) FILTER (event_type = 'enroll') AS enrolls,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount,
       coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refund_amount,
       purchase_amount - refund_amount AS net_amount
FROM marked
GROUP BY 1, 2, 3
