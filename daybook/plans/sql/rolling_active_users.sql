WITH visits AS (
    SELECT DISTINCT user_id, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS visited
    FROM event_log WHERE event_type = 'page_view'
), calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS day
    FROM visits
)
SELECT day,
       count(DISTINCT user_id) FILTER (visited = day) AS visitors_1d,
       count(DISTINCT user_id) FILTER (visited > day - 7) AS visitors_7d,
       count(DISTINCT user_id) AS visitors_28d
FROM calendar LEFT JOIN visits ON visited BETWEEN day - 27 AND day
GROUP BY day
