WITH counts AS (
    SELECT range_id, user_id, count(*) AS event_cnt
    FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
    GROUP BY ALL
)
SELECT range_id,
       row_number() OVER (PARTITION BY range_id ORDER BY event_cnt DESC, user_id)::INTEGER AS rank,
       user_id, event_cnt
FROM counts
QUALIFY rank <= 10
