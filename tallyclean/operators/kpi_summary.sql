-- Headline figures of clean_order_lines. Ratios are rounded half away from zero with
-- exact integer arithmetic on amounts scaled to whole ten-thousandths.
WITH sums AS (
    SELECT count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers,
           sum(CAST(sales * 10000 AS BIGINT)) AS s4,
           sum(CAST(profit * 10000 AS BIGINT)) AS p4,
           sum(sales) AS s,
           sum(profit) AS p,
           sum(quantity) AS units,
           sum(ship_date - order_date) AS days,
           count(*) AS lines
    FROM clean_order_lines
)
SELECT CAST(orders AS BIGINT) AS total_orders,
       CAST(customers AS BIGINT) AS unique_customers,
       CAST(round(s, 2) AS DECIMAL(38, 2)) AS total_sales,
       CAST(round(p, 2) AS DECIMAL(38, 2)) AS total_profit,
       CAST(CASE WHEN s4 <> 0 THEN CAST(sign(p4) * sign(s4) * ((2 * abs(p4) * 10000 + abs(s4)) // (2 * abs(s4))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END
           AS DECIMAL(38, 2)) AS profit_margin_pct,
       CAST(CASE WHEN orders > 0 THEN CAST(sign(s4) * ((2 * abs(s4) + 100 * orders) // (200 * orders)) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END
           AS DECIMAL(38, 2)) AS average_order_value,
       CAST(units AS BIGINT) AS total_units_sold,
       CAST(CASE WHEN lines > 0 THEN CAST((20 * days + lines) // (2 * lines) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) END
           AS DECIMAL(38, 1)) AS avg_fulfillment_days
FROM sums
