WITH documents AS (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS document FROM event_messages
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(
                  document ->> '$.event_time',
                  '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)')
              THEN try_cast(upper(document ->> '$.event_time') AS TIMESTAMPTZ) END AS event_time
    FROM documents
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (event_time IS NULL) AS untimed,
       count(*) FILTER (received_at < event_time) AS early,
       count(*) FILTER ((received_at AT TIME ZONE 'Asia/Seoul')::DATE
                        > (event_time AT TIME ZONE 'Asia/Seoul')::DATE) AS after_day_end,
       max(epoch_us(received_at) - epoch_us(event_time)) AS max_lag_us
FROM timed
GROUP BY ALL
