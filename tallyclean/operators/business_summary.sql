-- Dirty (order_lines_raw) against clean_order_lines totals. Dirty sums take values that,
-- without '$' and ',' and untrimmed, are plain signed numbers.
WITH dirty AS (
    SELECT CAST(count(*) AS DECIMAL(38, 4)) AS total_line_items,
           CAST(sum(CASE WHEN regexp_full_match(replace(replace(profit, '$', ''), ',', ''), '-?[0-9]+\.?[0-9]*')
                THEN CAST(replace(replace(profit, '$', ''), ',', '') AS DECIMAL(14, 4)) END) AS DECIMAL(38, 4)) AS total_profit,
           CAST(sum(CASE WHEN regexp_full_match(replace(replace(sales, '$', ''), ',', ''), '-?[0-9]+\.?[0-9]*')
                THEN CAST(replace(replace(sales, '$', ''), ',', '') AS DECIMAL(14, 4)) END) AS DECIMAL(38, 4)) AS total_sales
    FROM order_lines_raw
),
cleaned AS (
    SELECT CAST(count(*) AS DECIMAL(38, 4)) AS total_line_items,
           CAST(sum(profit) AS DECIMAL(38, 4)) AS total_profit,
           CAST(sum(sales) AS DECIMAL(38, 4)) AS total_sales
    FROM clean_order_lines
),
metrics AS (
    SELECT 'total_line_items' AS metric_name, d.total_line_items AS dirty_value, c.total_line_items AS clean_value FROM dirty d, cleaned c
    UNION ALL
    SELECT 'total_profit', d.total_profit, c.total_profit FROM dirty d, cleaned c
    UNION ALL
    SELECT 'total_sales', d.total_sales, c.total_sales FROM dirty d, cleaned c
),
scaled AS (
    SELECT *, CAST((dirty_value - clean_value) * 10000 AS HUGEINT) AS d4, CAST(clean_value * 10000 AS HUGEINT) AS c4
    FROM metrics
)
SELECT metric_name, dirty_value, clean_value,
       CAST(round(dirty_value - clean_value, 2) AS DECIMAL(38, 2)) AS absolute_impact,
       CAST(CASE WHEN c4 <> 0 THEN CAST(sign(d4) * sign(c4) * ((2 * abs(d4) * 10000 + abs(c4)) // (2 * abs(c4))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END
           AS DECIMAL(38, 2)) AS relative_impact_pct
FROM scaled
ORDER BY metric_name
