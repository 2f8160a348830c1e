WITH history AS (
    FROM event_log
    UNION ALL
    FROM event_archive
    WHERE (event_time AT TIME ZONE 'Asia/Seoul')::DATE
          NOT IN (SELECT (event_time AT TIME ZONE 'Asia/Seoul')::DATE FROM event_log)
), held AS (
    SELECT *, event_time AT TIME ZONE 'Asia/Seoul' AS wall_clock,
           coalesce(if(event_type = 'purchase', amount, 0), 0)::BIGINT AS bought,
           coalesce(if(event_type = 'refund', amount, 0), 0)::BIGINT AS refunded
    FROM dashboard_ranges JOIN history ON event_time BETWEEN range_start AND range_end
), overall AS (
    SELECT range_id, count(event_time) AS total, count(*) FILTER (event_type = 'error') AS errors,
           coalesce(sum(bought - refunded), 0) AS net
    FROM dashboard_ranges LEFT JOIN held USING (range_id)
    GROUP BY range_id
), visitors AS (
    SELECT min(event_time) AS first_seen FROM history WHERE event_type = 'page_view'
    GROUP BY user_id
), days AS (
    SELECT range_id, strftime(wall_clock, '%Y-%m-%d') AS label,
           sum(bought) AS bought, sum(refunded) AS refunded
    FROM held
    GROUP BY ALL
), users AS (
    SELECT range_id, user_id, count(*) AS cnt
    FROM held
    GROUP BY range_id, user_id
    QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY cnt DESC, user_id) <= 10
), whole_numbers (range_id, panel, row_key, measure, value) AS (
    SELECT range_id, 'total', 'all', 'total_events', total FROM overall
    UNION ALL SELECT range_id, 'new_visitors', 'all', 'new_visitors', count(first_seen)
              FROM dashboard_ranges
              LEFT JOIN visitors ON first_seen BETWEEN range_start AND range_end
              GROUP BY range_id
    UNION ALL SELECT range_id, 'net_revenue', 'all', 'net_amount', net FROM overall
    UNION ALL SELECT range_id, 'hourly', strftime(wall_clock, '%Y-%m-%d %H'), event_type, count(*)
              FROM held GROUP BY 1, 3, 4
    UNION ALL SELECT range_id, 'daily_revenue', label, 'purchase_amount', bought FROM days
    UNION ALL SELECT range_id, 'daily_revenue', label, 'refund_amount', refunded FROM days
    UNION ALL SELECT range_id, 'type_counts', event_type, 'cnt', count(*) FROM held GROUP BY 1, 3
    UNION ALL SELECT range_id, 'top_users', user_id, 'event_cnt', cnt FROM users
)
SELECT * REPLACE (value::DECIMAL(38, 2) AS value) FROM whole_numbers
UNION ALL
SELECT range_id, 'error_rate', 'all', 'error_rate_pct',
       (((20000 * errors + total) // nullif(2 * total, 0)) / 100.0)::DECIMAL(38, 2)
FROM overall
