WITH winners AS (
    SELECT course_id, title, category, price::INTEGER AS price,
           discount_price::INTEGER AS discount_price, is_free
    FROM course_batches
    WHERE coalesce(
        course_id IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
        AND is_free IS NOT NULL AND price BETWEEN -2147483648 AND 2147483647
        AND coalesce(discount_price, 0) BETWEEN -2147483648 AND 2147483647, false)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY course_id)
), changed AS (
    FROM winners EXCEPT FROM courses
)
SELECT *, if(course_id IN (SELECT course_id FROM courses), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM courses ANTI JOIN changed USING (course_id)
