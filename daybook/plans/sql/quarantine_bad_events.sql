WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        if(regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
           NULL, 'event_id'),
        if(event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error'),
           NULL, 'event_type'),
        if(event_time IS NULL, 'event_time', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if(session_id IS NULL, 'session_id', NULL),
        if(amount NOT BETWEEN -2147483648 AND 2147483647, 'amount', NULL)
    ), '') AS bad_columns
    FROM event_batches
)
SELECT row_id, batch_id,
       if(bad_columns IS NULL, strftime(event_time AT TIME ZONE 'Asia/Seoul', 'events_%Y%m%d'),
          'quarantine') AS destination,
       bad_columns
FROM judged
