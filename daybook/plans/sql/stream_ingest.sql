WITH documents AS (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS document FROM event_messages
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(
                  document ->> '$.event_time',
                  '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)')
              THEN try_cast(upper(document ->> '$.event_time') AS TIMESTAMPTZ) END AS event_time
    FROM documents
), fields AS (
    SELECT message_id, lower(document ->> '$.event_id') AS event_id,
           document ->> '$.event_type' AS event_type, event_time,
           document ->> '$.user_id' AS user_id, document ->> '$.session_id' AS session_id,
           document ->> '$.course_id' AS course_id,
           try_cast(document ->> '$.amount' AS INTEGER) AS amount,
           document ->> '$.error_code' AS error_code, document
    FROM timed
), valid AS (
    SELECT * EXCLUDE (document)
    FROM fields
    WHERE regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
      AND event_time IS NOT NULL
      AND json_type(document, '$.user_id') = 'VARCHAR'
      AND json_type(document, '$.session_id') = 'VARCHAR'
      AND coalesce(json_type(document, '$.course_id'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(document, '$.error_code'), 'NULL') IN ('NULL', 'VARCHAR')
      AND (coalesce(json_type(document, '$.amount'), 'NULL') = 'NULL'
           OR json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT') AND amount IS NOT NULL)
)
SELECT message_id, valid.message_id IS NOT NULL AS stored, valid.* EXCLUDE (message_id)
FROM event_messages LEFT JOIN valid USING (message_id)
