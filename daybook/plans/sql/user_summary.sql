WITH interests AS (
    SELECT user_id, category, count(*) AS views
    FROM event_log JOIN courses USING (course_id)
    WHERE event_type = 'page_view'
    GROUP BY ALL
), favourites AS (
    SELECT user_id, first(category ORDER BY views DESC, category) AS top_category
    FROM interests
    GROUP BY ALL
)
SELECT user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT (event_time AT TIME ZONE 'Asia/Seoul')::DATE)
           FILTER (event_type = 'page_view') AS active_days,
       count(DISTINCT session_id) FILTER (event_type = 'page_view') AS sessions,
       count(DISTINCT course_id) FILTER (event_type = 'enroll') AS courses_enrolled,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT
       - coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS net_amount,
       top_category
FROM event_log LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category
