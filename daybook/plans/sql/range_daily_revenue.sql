SELECT range_id, (event_time AT TIME ZONE 'Asia/Seoul')::DATE AS day,
       strftime(day, '%m-%d') AS day_label,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_amount,
       coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS refund_amount
FROM dashboard_ranges JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY 1, 2
