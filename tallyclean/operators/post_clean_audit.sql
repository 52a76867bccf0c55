-- What must never remain in clean_order_lines.
SELECT CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS clean_orders,
       CAST(count(*) FILTER (WHERE sales < 0 OR quantity <= 0 OR discount NOT BETWEEN 0 AND 1) AS BIGINT) AS out_of_range_rows,
       CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS null_row_ids,
       CAST(count(*) - count(DISTINCT row_id) AS BIGINT) AS surplus_row_ids
FROM clean_order_lines
