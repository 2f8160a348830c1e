WITH live AS (
    SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, 'live' AS tier FROM event_log
), archived AS (
    SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day, 'archive' AS tier
    FROM event_archive
), history AS (
    FROM live UNION ALL FROM archived ANTI JOIN live USING (day)
), visitors AS (
    SELECT min(day) AS first_day FROM history WHERE event_type = 'page_view' GROUP BY user_id
)
SELECT day, tier, count(*) AS total, count(*) FILTER (event_type = 'error') AS errors,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT
       - coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS net_amount,
       (SELECT count(*) FROM visitors WHERE first_day = day) AS new_visitors
FROM history
GROUP BY day, tier
