WITH triggers AS (
    SELECT session_id, user_id, event_time,
           first(event_type ORDER BY event_id DESC, event_type DESC) AS trigger_type
    FROM event_log WHERE event_type <> 'error'
    GROUP BY ALL
), counts AS (
    SELECT error_code, trigger_type, count(*) AS errors, sum(count(*)) OVER () AS total
    FROM (FROM event_log WHERE event_type = 'error') e
    ASOF LEFT JOIN triggers t
      ON e.session_id = t.session_id AND e.user_id = t.user_id AND e.event_time > t.event_time
    GROUP BY 1, 2
)
SELECT * EXCLUDE (total), ((20000 * errors + total) // nullif(2 * total, 0)) / 100.0 AS pct
FROM counts
