WITH categories AS (
    SELECT category, count(*) AS courses, count(*) FILTER (is_free) AS free_courses,
           count(*) FILTER (NOT is_free AND discount_price <> 0) AS discounted_courses,
           count(*) FILTER (NOT is_free) AS paid,
           sum(coalesce(nullif(discount_price, 0), price)) FILTER (NOT is_free) AS charged
    FROM courses
    GROUP BY category
)
SELECT * EXCLUDE (paid, charged),
       sign(charged) * ((200 * abs(charged) + paid) // nullif(2 * paid, 0)) / 100.0
           AS avg_paid_price
FROM categories
