-- Rows of clean_order_lines breaking each row rule (a null rule passes).
WITH c AS (
    SELECT count(*) FILTER (WHERE NOT (sales >= 0)) AS chk_sales_non_negative,
           count(*) FILTER (WHERE NOT (quantity > 0)) AS chk_quantity_positive,
           count(*) FILTER (WHERE NOT (discount BETWEEN 0 AND 1)) AS chk_discount_range,
           count(*) FILTER (WHERE NOT (ship_date >= order_date)) AS chk_ship_after_order
    FROM clean_order_lines
),
u AS (UNPIVOT c ON chk_sales_non_negative, chk_quantity_positive, chk_discount_range, chk_ship_after_order
      INTO NAME "constraint" VALUE violations)
SELECT "constraint", CAST(violations AS BIGINT) AS violations FROM u
