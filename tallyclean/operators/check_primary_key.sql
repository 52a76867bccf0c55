-- Row-key violations among every passing row before deduplication.
WITH passing AS (
    SELECT row_id FROM order_lines_raw
    WHERE row_id IS NOT NULL AND row_id >= 0
  AND regexp_full_match(trim(replace(replace(sales, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
  AND regexp_full_match(trim(replace(replace(profit, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
  AND regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
  AND regexp_full_match(trim(discount, ' '), '-?[0-9]+\.?[0-9]*')
      AND (CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(strptime(trim(ship_date, ' '), '%Y/%m/%d') AS DATE) END) >= (CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) END)
)
SELECT 'pk_row_id' AS "constraint",
       CAST(count(*) FILTER (WHERE row_id IS NULL) + count(row_id) - count(DISTINCT row_id) AS BIGINT) AS violations
FROM passing
