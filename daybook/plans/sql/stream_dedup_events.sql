SELECT DISTINCT * FROM event_log
