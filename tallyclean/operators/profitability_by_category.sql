-- Sales, profit, margin and mean discount per category and sub-category of
-- clean_order_lines, by rounded profit ascending.
WITH g AS (
    SELECT category, sub_category, count(DISTINCT order_id) AS orders, count(*) AS line_items, sum(sales) AS s, sum(profit) AS p, sum(CAST(sales * 10000 AS BIGINT)) AS s4, sum(CAST(profit * 10000 AS BIGINT)) AS p4,
           sum(CAST(discount * 10000 AS BIGINT)) AS d4, count(discount) AS nd
    FROM clean_order_lines
    GROUP BY category, sub_category
)
SELECT category, sub_category, CAST(orders AS BIGINT) AS orders, CAST(line_items AS BIGINT) AS line_items,
       CAST(round(s, 2) AS DECIMAL(38, 2)) AS total_sales, CAST(round(p, 2) AS DECIMAL(38, 2)) AS total_profit,
       CAST(CASE WHEN s4 <> 0 THEN CAST(sign(p4) * sign(s4) * ((2 * abs(p4) * 10000 + abs(s4)) // (2 * abs(s4))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(38, 2)) AS profit_margin_pct,
       CAST(CASE WHEN nd > 0 THEN CAST((2 * d4 + 10 * nd) // (20 * nd) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) END
           AS DECIMAL(38, 1)) AS avg_discount_pct
FROM g
ORDER BY total_profit ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST
