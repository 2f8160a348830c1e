SELECT range_id,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::BIGINT
       - coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::BIGINT AS net_amount
FROM dashboard_ranges LEFT JOIN event_log ON event_time BETWEEN range_start AND range_end
GROUP BY ALL
