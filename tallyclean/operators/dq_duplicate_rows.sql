-- Row keys held by two or more raw rows, plus the null key, with surplus rows.
SELECT row_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(CASE WHEN row_id IS NULL THEN count(*) ELSE count(*) - 1 END AS BIGINT) AS surplus
FROM order_lines_raw
GROUP BY row_id
HAVING row_id IS NULL OR count(*) > 1
