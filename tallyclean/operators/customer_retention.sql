-- Customers of each first-order month that order again in later months.
WITH lines AS (
    SELECT customer_id, order_id, sales, strftime(order_date, '%Y-%m') AS order_month,
           min(strftime(order_date, '%Y-%m')) OVER (PARTITION BY customer_id) AS cohort_month
    FROM clean_order_lines
    WHERE customer_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM lines GROUP BY cohort_month
),
months AS (
    SELECT cohort_month, order_month, count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT order_id) AS orders, sum(sales) AS sales
    FROM lines GROUP BY cohort_month, order_month
)
SELECT cohort_month, order_month, cohort_customers, active_customers,
       CAST(CAST((20000 * active_customers + cohort_customers) // (2 * cohort_customers) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) AS retention_pct,
       orders, CAST(round(sales, 2) AS DECIMAL(38, 2)) AS total_sales
FROM months JOIN cohorts USING (cohort_month)
