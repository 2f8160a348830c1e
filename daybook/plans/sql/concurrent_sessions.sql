WITH sessions AS (
    SELECT min(event_time) AS started_at, max(event_time) AS ended_at
    FROM event_log WHERE event_type <> 'refund' GROUP BY session_id, user_id
), touched AS (
    SELECT *, unnest(generate_series((started_at AT TIME ZONE 'Asia/Seoul')::DATE,
                                     (ended_at AT TIME ZONE 'Asia/Seoul')::DATE,
                                     INTERVAL 1 DAY))::DATE AS day
    FROM sessions
), clipped AS (
    SELECT day, greatest(started_at, day::TIMESTAMP AT TIME ZONE 'Asia/Seoul') AS opens, ended_at
    FROM touched
), levels AS (
    SELECT day, moment, sum(step) OVER (PARTITION BY day ORDER BY moment, step DESC) AS level, step
    FROM (SELECT day, opens AS moment, 1 AS step FROM clipped
          UNION ALL SELECT day, ended_at, -1 FROM clipped)
)
SELECT day, count(*) AS sessions, max(level)::BIGINT AS peak_sessions,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY day
