WITH variants AS (
    SELECT *, count(*) AS n FROM event_log GROUP BY ALL
)
SELECT * EXCLUDE (n), (sum(n) OVER copies_of)::BIGINT AS copies,
       count(*) OVER copies_of > 1 AS conflicting
FROM variants
WINDOW copies_of AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time, event_type, user_id, session_id,
             course_id NULLS FIRST, amount NULLS FIRST, error_code NULLS FIRST
) = 1
