WITH judged AS (
    SELECT *, coalesce(
        course_id IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
        AND is_free IS NOT NULL AND price BETWEEN -2147483648 AND 2147483647
        AND coalesce(discount_price, 0) BETWEEN -2147483648 AND 2147483647, false) AS is_valid
    FROM course_batches
), accepted AS (
    FROM judged QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)
), winners AS (
    SELECT course_id, title, category, price::INTEGER AS price,
           discount_price::INTEGER AS discount_price, is_free
    FROM accepted
    QUALIFY row_id = min(row_id) OVER (PARTITION BY course_id)
)
SELECT *, false AS added FROM courses
UNION ALL
SELECT *, true FROM winners ANTI JOIN courses USING (course_id)
