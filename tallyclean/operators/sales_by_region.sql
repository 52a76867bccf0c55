-- Sales, profit and margin per region of clean_order_lines, by rounded sales descending.
WITH g AS (
    SELECT region, count(DISTINCT order_id) AS orders, count(*) AS line_items, sum(sales) AS s, sum(profit) AS p, sum(CAST(sales * 10000 AS BIGINT)) AS s4, sum(CAST(profit * 10000 AS BIGINT)) AS p4
    FROM clean_order_lines
    GROUP BY region
)
SELECT region, CAST(orders AS BIGINT) AS orders, CAST(line_items AS BIGINT) AS line_items,
       CAST(round(s, 2) AS DECIMAL(38, 2)) AS total_sales, CAST(round(p, 2) AS DECIMAL(38, 2)) AS total_profit,
       CAST(CASE WHEN s4 <> 0 THEN CAST(sign(p4) * sign(s4) * ((2 * abs(p4) * 10000 + abs(s4)) // (2 * abs(s4))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(38, 2)) AS profit_margin_pct
FROM g
ORDER BY total_sales DESC NULLS FIRST, region ASC NULLS LAST
