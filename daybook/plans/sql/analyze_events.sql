SELECT 'event_time' AS column_name, count(*) AS row_count,
       count(*) - count(event_time) AS num_nulls,
       epoch_us(min(event_time)) AS min_value, epoch_us(max(event_time)) AS max_value
FROM event_log
UNION ALL SELECT 'amount', count(*), count(*) - count(amount), min(amount), max(amount)
          FROM event_log
UNION ALL SELECT 'event_id', count(*), count(*) - count(event_id), NULL, NULL FROM event_log
UNION ALL SELECT 'event_type', count(*), count(*) - count(event_type), NULL, NULL FROM event_log
UNION ALL SELECT 'user_id', count(*), count(*) - count(user_id), NULL, NULL FROM event_log
UNION ALL SELECT 'session_id', count(*), count(*) - count(session_id), NULL, NULL FROM event_log
UNION ALL SELECT 'course_id', count(*), count(*) - count(course_id), NULL, NULL FROM event_log
UNION ALL SELECT 'error_code', count(*), count(*) - count(error_code), NULL, NULL FROM event_log
