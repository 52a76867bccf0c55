-- The ten (product_name, sub_category) groups of clean_order_lines with the highest
-- rounded sales; ties at the cut go to the smaller keys.
SELECT product_name, sub_category, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS line_items,
       CAST(round(sum(sales), 2) AS DECIMAL(38, 2)) AS total_sales,
       CAST(round(sum(profit), 2) AS DECIMAL(38, 2)) AS total_profit
FROM clean_order_lines
GROUP BY product_name, sub_category
ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS LAST, sub_category ASC NULLS LAST
LIMIT 10
