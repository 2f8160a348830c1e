WITH totals AS (
    SELECT count(*) AS event_rows, count(DISTINCT event_id) AS distinct_event_ids,
           coalesce(sum(amount), 0)::BIGINT AS amount_sum,
           (SELECT count(*) FROM courses) AS course_rows
    FROM event_log
)
SELECT 2 AS attempt, 'loaded' AS outcome, * FROM totals
UNION ALL SELECT 3, if(event_rows > 0, 'skipped', 'loaded'), * FROM totals
UNION ALL SELECT 1, 'stopped', 0, 0, 0, 0
