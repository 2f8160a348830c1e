SELECT r.event_id AS refund_id, p.event_id AS purchase_id, r.user_id, r.course_id, r.amount,
       epoch_us(r.event_time) - epoch_us(p.event_time) AS delay_us
FROM (FROM event_log WHERE event_type = 'refund') r
LEFT JOIN (FROM event_log WHERE event_type = 'purchase') p
  ON p.user_id = r.user_id AND p.course_id = r.course_id
 AND p.event_time < r.event_time AND p.event_time >= r.event_time - INTERVAL 72 HOUR
