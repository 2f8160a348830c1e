WITH RECURSIVE members AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY session_id) AS host
    FROM (SELECT DISTINCT session_id, user_id FROM event_log)
), links AS (
    SELECT user_id AS a, host AS b FROM members UNION SELECT host, user_id FROM members
), reached (user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) >= a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
), groups AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
