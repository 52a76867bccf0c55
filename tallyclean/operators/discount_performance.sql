-- Lines, sales, profit and margin per discount band of clean_order_lines, ordered by the
-- band's smallest discount.
WITH banded AS (
    SELECT *, CASE WHEN discount = 0 THEN 'No discount'
                   WHEN discount <= 0.10 THEN 'Low (0-10%)'
                   WHEN discount <= 0.20 THEN 'Medium (10-20%)'
                   ELSE 'High (>20%)' END AS discount_band
    FROM clean_order_lines
),
g AS (
    SELECT discount_band, count(*) AS line_items, sum(sales) AS s, sum(profit) AS p,
           sum(CAST(sales * 10000 AS BIGINT)) AS s4, sum(CAST(profit * 10000 AS BIGINT)) AS p4,
           min(discount) AS lowest
    FROM banded
    GROUP BY discount_band
)
SELECT discount_band, CAST(line_items AS BIGINT) AS line_items,
       CAST(round(s, 2) AS DECIMAL(38, 2)) AS total_sales, CAST(round(p, 2) AS DECIMAL(38, 2)) AS total_profit,
       CAST(CASE WHEN s4 <> 0 THEN CAST(sign(p4) * sign(s4) * ((2 * abs(p4) * 10000 + abs(s4)) // (2 * abs(s4))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END AS DECIMAL(38, 2)) AS profit_margin_pct
FROM g
ORDER BY lowest ASC NULLS LAST
