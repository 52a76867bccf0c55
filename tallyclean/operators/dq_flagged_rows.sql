-- Every (raw row, check) flagged by the nine row-level checks.
SELECT row_id, 'negative_sales' AS defect_type FROM order_lines_raw
WHERE starts_with(trim(sales, ' '), '-') AND regexp_full_match(translate(trim(sales, ' '), '$,-', ''), '[0-9]+\.?[0-9]*')
UNION ALL
SELECT row_id, 'currency_formatted_sales' FROM order_lines_raw
WHERE starts_with(trim(sales, ' '), '$') AND length(trim(sales, ' ')) > 1
UNION ALL
SELECT row_id, 'null_customer_name' FROM order_lines_raw
WHERE lower(trim(coalesce(customer_name, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')
UNION ALL
SELECT row_id, 'null_postal_code' FROM order_lines_raw
WHERE lower(trim(coalesce(postal_code, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')
UNION ALL
SELECT row_id, 'mixed_date_formats' FROM order_lines_raw
WHERE regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
   OR regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
UNION ALL
SELECT row_id, 'whitespace_case_labels' FROM order_lines_raw
WHERE trim(ship_mode, ' ') <> ship_mode OR ship_mode = lower(ship_mode)
   OR trim(category, ' ') <> category OR category = lower(category)
   OR trim(region, ' ') <> region OR region = lower(region)
UNION ALL
SELECT row_id, 'malformed_order_id' FROM order_lines_raw
WHERE NOT regexp_full_match(upper(trim(order_id, ' ')), '[A-Z]{2}-[0-9]{4}-[0-9]+')
UNION ALL
SELECT row_id, 'malformed_customer_id' FROM order_lines_raw
WHERE NOT regexp_full_match(upper(trim(customer_id, ' ')), '[A-Z]{2}-[0-9]+')
UNION ALL
SELECT row_id, 'malformed_product_id' FROM order_lines_raw
WHERE NOT regexp_full_match(upper(trim(product_id, ' ')), '(?s).{2,}-.{2}-[0-9]+')
