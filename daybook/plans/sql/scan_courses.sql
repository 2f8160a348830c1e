SELECT course_id, title, category, price, discount_price, is_free FROM courses
