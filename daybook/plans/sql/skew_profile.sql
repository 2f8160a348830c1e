WITH counts AS (
    SELECT 'user_id' AS key_column, count(*) AS n FROM event_log GROUP BY user_id
    UNION ALL
    SELECT 'course_id', count(*) FROM event_log WHERE course_id IS NOT NULL GROUP BY course_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY n DESC) AS rank FROM counts
), fits AS (
    SELECT key_column, count(n) AS n_keys, sum(n) FILTER (rank <= 10) AS top, sum(n) AS total,
           count(DISTINCT n) FILTER (rank <= 1000) = 1 AS is_flat,
           regr_slope(ln(n), ln(rank)) FILTER (rank <= 1000) AS slope,
           regr_r2(ln(n), ln(rank)) FILTER (rank <= 1000) AS fit
    FROM (VALUES ('user_id'), ('course_id')) AS wanted (key_column)
    LEFT JOIN ranked USING (key_column)
    GROUP BY key_column
)
SELECT key_column, n_keys, ((20000 * top + total) // nullif(2 * total, 0)) / 100.0 AS top10_pct,
       CASE WHEN n_keys >= 2 THEN if(is_flat, 0, -slope) END AS zipf_s,
       CASE WHEN n_keys >= 2 THEN if(is_flat, 1, fit) END AS r2
FROM fits
