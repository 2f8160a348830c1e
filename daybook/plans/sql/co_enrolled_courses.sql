WITH learners AS (
    SELECT user_id, course_id, count(*) OVER (PARTITION BY course_id) AS size
    FROM (SELECT DISTINCT user_id, course_id FROM event_log SEMI JOIN courses USING (course_id)
          WHERE event_type = 'enroll')
), pairs AS (
    SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM learners a JOIN learners b ON a.user_id = b.user_id AND a.course_id <> b.course_id
    GROUP BY a.course_id, b.course_id, a.size, b.size
)
SELECT course_id,
       row_number() OVER (PARTITION BY course_id ORDER BY shared_users DESC, other_course_id)
           ::INTEGER AS rank,
       other_course_id, shared_users, jaccard
FROM pairs
QUALIFY rank <= 5
