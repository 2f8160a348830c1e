SELECT event_id, event_type, event_time, user_id, session_id, course_id, amount, error_code
FROM event_log
