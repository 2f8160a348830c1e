WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time AT TIME ZONE 'Asia/Seoul')::DATE AS week
    FROM event_log WHERE event_type = 'page_view'
), members AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY ALL
), chances AS (
    SELECT *, unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INTEGER
                  AS week_offset
    FROM members
), counts AS (
    SELECT cohort_week, week_offset, count(*) AS cohort_users, count(week) AS active_users
    FROM chances c
    LEFT JOIN active a ON a.user_id = c.user_id AND a.week = c.cohort_week + 7 * c.week_offset
    GROUP BY ALL
)
SELECT *, ((20000 * active_users + cohort_users) // nullif(2 * cohort_users, 0)) / 100.0
              AS retention_pct
FROM counts
