WITH span AS (
    SELECT max(event_time) - INTERVAL 168 HOUR AS since FROM event_log HAVING count(*) > 0
), recent AS (
    SELECT *, event_time AT TIME ZONE 'Asia/Seoul' AS wall_clock
    FROM event_log WHERE event_time >= (SELECT since FROM span)
), days AS (
    SELECT strftime(wall_clock, '%m-%d') AS label,
           count(*) FILTER (event_type = 'error') AS errors, count(*) AS total,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS bought,
           coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refunded
    FROM recent
    GROUP BY ALL
), overall AS (
    SELECT sum(errors) AS errors, sum(total) AS total, sum(bought - refunded) AS net
    FROM days HAVING count(*) > 0
), visitors AS (
    SELECT min(event_time) AS first_seen FROM event_log WHERE event_type = 'page_view'
    GROUP BY user_id
), users AS (
    SELECT user_id, count(*) AS cnt FROM recent GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
), whole_numbers (panel, row_key, measure, value) AS (
    SELECT 'total', 'all', 'total_events', total FROM overall
    UNION ALL SELECT 'new_visitors', 'all', 'new_visitors',
                     (SELECT count(*) FROM visitors WHERE first_seen >= since)
              FROM span
    UNION ALL SELECT 'net_revenue', 'all', 'net_amount', net FROM overall
    UNION ALL SELECT 'hourly', strftime(wall_clock, '%Y-%m-%d %H'), event_type, count(*)
              FROM recent GROUP BY 2, 3
    UNION ALL SELECT 'daily_revenue', label, 'purchase_amount', bought FROM days
    UNION ALL SELECT 'daily_revenue', label, 'refund_amount', refunded FROM days
    UNION ALL SELECT 'type_counts', event_type, 'cnt', count(*) FROM recent GROUP BY 2
    UNION ALL SELECT 'top_users', user_id, 'event_cnt', cnt FROM users
)
SELECT * REPLACE (value::DECIMAL(38, 2) AS value) FROM whole_numbers
UNION ALL
SELECT 'error_rate', 'all', 'error_rate_pct',
       (((20000 * errors + total) // nullif(2 * total, 0)) / 100.0)::DECIMAL(38, 2)
FROM overall
