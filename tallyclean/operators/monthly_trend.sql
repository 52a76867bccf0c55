-- Orders, lines, sales and profit per calendar month of clean_order_lines, ascending.
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS line_items,
       CAST(round(sum(sales), 2) AS DECIMAL(38, 2)) AS total_sales,
       CAST(round(sum(profit), 2) AS DECIMAL(38, 2)) AS total_profit
FROM clean_order_lines
GROUP BY month
ORDER BY month
