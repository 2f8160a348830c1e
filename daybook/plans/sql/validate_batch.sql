WITH event_flags AS (
    SELECT batch_id,
           event_id IS NULL AS event_id_null,
           NOT regexp_full_match(
               event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') AS event_id_form,
           event_type IS NULL AS event_type_null,
           event_type NOT IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
               AS event_type_unknown,
           event_time IS NULL AS event_time_null,
           user_id IS NULL AS user_id_null,
           session_id IS NULL AS session_id_null,
           amount NOT BETWEEN -2147483648 AND 2147483647 AS amount_range
    FROM event_batches
    UNION ALL BY NAME SELECT NULL::BIGINT AS batch_id
), course_flags AS (
    SELECT batch_id,
           course_id IS NULL AS course_id_null,
           title IS NULL AS title_null,
           category IS NULL AS category_null,
           price IS NULL AS price_null,
           is_free IS NULL AS is_free_null,
           price NOT BETWEEN -2147483648 AND 2147483647 AS price_range,
           discount_price NOT BETWEEN -2147483648 AND 2147483647 AS discount_price_range
    FROM course_batches
    UNION ALL BY NAME SELECT NULL::BIGINT AS batch_id
), flags AS (
    SELECT 'event_batches' AS table_name, *
    FROM event_flags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE batch_id)))
    UNION ALL
    SELECT 'course_batches', *
    FROM course_flags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE batch_id)))
)
SELECT table_name, rule, count(*) FILTER (broken) AS violations,
       count(DISTINCT batch_id) FILTER (broken) AS batches
FROM flags
GROUP BY ALL
