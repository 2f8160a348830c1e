WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM event_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, count(cells.column_name) - count(value) AS missing,
           count(cells.column_name) AS total, count(DISTINCT value) AS distinct_count
    FROM (SELECT column_name FROM (DESCRIBE event_log)) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT column_name, ((20000 * missing + total) // nullif(2 * total, 0)) / 100.0 AS null_pct,
       distinct_count
FROM counts
