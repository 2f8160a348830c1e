WITH hourly AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour FROM event_log
), hours AS (
    SELECT hour, count(*) FILTER (event_type = 'error') AS errors, count(*) AS total,
           ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0 AS rate
    FROM hourly
    GROUP BY hour
), raised AS (
    SELECT hour, rate, epoch_us(hour) // 3600000000 - row_number() OVER (ORDER BY hour) AS run
    FROM hours WHERE rate >= 2
), codes AS (
    SELECT run, error_code, count(*) AS errors
    FROM hourly JOIN raised USING (hour)
    WHERE event_type = 'error' AND error_code IS NOT NULL
    GROUP BY ALL
)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
       count(*) FILTER (event_type = 'error') AS errors, count(*) AS total,
       max(rate) AS peak_rate_pct, if(max(rate) >= 5, 'red', 'yellow') AS status,
       count(DISTINCT user_id) FILTER (event_type = 'error') AS users_hit,
       (SELECT first(error_code ORDER BY errors DESC, error_code) FROM codes
        WHERE codes.run = raised.run) AS top_error_code
FROM hourly JOIN raised USING (hour)
GROUP BY run
