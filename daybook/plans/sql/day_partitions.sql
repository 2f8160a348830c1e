WITH dated AS (
    SELECT *, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day FROM event_log
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
)
SELECT strftime(day, 'events_%Y%m%d') AS name, day AS from_day, day + 1 AS to_day FROM calendar
