-- Closing totals: clean lines and orders, issues found, dirty and clean sales.
WITH dirty AS (
    SELECT count(*) FILTER (WHERE sales IS NOT NULL AND NOT regexp_full_match(replace(replace(sales, '$', ''), ',', ''),
               ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) AS bad,
           sum(CASE WHEN regexp_full_match(replace(replace(sales, '$', ''), ',', ''), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN CAST(trim(replace(replace(sales, '$', ''), ',', ''), ' ') AS DECIMAL(38, 12)) END) AS total
    FROM order_lines_raw
),
issues AS (
    SELECT
        count(*) FILTER (WHERE starts_with(trim(sales, ' '), '-')
                         AND regexp_full_match(translate(trim(sales, ' '), '$,-', ''), '[0-9]+\.?[0-9]*'))
      + count(*) FILTER (WHERE starts_with(trim(sales, ' '), '$') AND length(trim(sales, ' ')) > 1)
      + count(*) FILTER (WHERE lower(trim(coalesce(customer_name, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none'))
      + count(*) FILTER (WHERE lower(trim(coalesce(postal_code, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none'))
      + count(*) FILTER (WHERE regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            OR regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}'))
      + count(*) FILTER (WHERE trim(ship_mode, ' ') <> ship_mode OR ship_mode = lower(ship_mode)
                            OR trim(category, ' ') <> category OR category = lower(category)
                            OR trim(region, ' ') <> region OR region = lower(region))
      + count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(order_id, ' ')), '[A-Z]{2}-[0-9]{4}-[0-9]+'))
      + count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(customer_id, ' ')), '[A-Z]{2}-[0-9]+'))
      + count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(product_id, ' ')), '(?s).{2,}-.{2}-[0-9]+'))
      + count(*) - count(DISTINCT row_id) AS dq_issues
    FROM order_lines_raw
),
cleaned AS (
    SELECT count(*) AS clean_rows, count(DISTINCT order_id) AS clean_orders, sum(sales) AS clean_sales
    FROM clean_order_lines
)
SELECT CAST(c.clean_rows AS BIGINT) AS clean_rows, CAST(c.clean_orders AS BIGINT) AS clean_orders,
       CAST(i.dq_issues AS BIGINT) AS dq_issues,
       CAST(CASE WHEN d.bad = 0 THEN round(d.total, 2) END AS DECIMAL(38, 2)) AS dirty_sales,
       CAST(round(c.clean_sales, 2) AS DECIMAL(38, 2)) AS clean_sales
FROM cleaned c, issues i, dirty d
