SELECT r.event_id AS refund_id, p.event_id AS purchase_id, r.user_id, r.course_id, r.amount,
       epoch_us(r.event_time) - epoch_us(p.event_time) AS delay_us,
       CASE WHEN p.event_id IS NOT NULL THEN coalesce(p.amount = r.amount, false) END AS is_full
FROM event_log r
LEFT JOIN LATERAL (
    FROM event_log e
    WHERE e.event_type = 'purchase' AND e.user_id = r.user_id AND e.course_id = r.course_id
      AND e.event_time < r.event_time
    ORDER BY e.event_time DESC, e.event_id DESC, e.amount DESC NULLS LAST
    LIMIT 1
) p ON true
WHERE r.event_type = 'refund'
