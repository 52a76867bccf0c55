-- Nulls in each required column of clean_order_lines.
WITH c AS (
    SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
           count(*) FILTER (WHERE order_date IS NULL) AS order_date,
           count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
           count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE sales IS NULL) AS sales,
           count(*) FILTER (WHERE quantity IS NULL) AS quantity,
           count(*) FILTER (WHERE discount IS NULL) AS discount,
           count(*) FILTER (WHERE profit IS NULL) AS profit
    FROM clean_order_lines
),
u AS (UNPIVOT c ON order_id, order_date, ship_date, customer_id, sales, quantity, discount, profit
      INTO NAME column_name VALUE violations)
SELECT column_name, CAST(violations AS BIGINT) AS violations FROM u
