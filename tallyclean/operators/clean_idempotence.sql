-- Cleaning clean_order_lines again: only a postal code still ending in '.0' changes.
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city,
       state_province, regexp_replace(postal_code, '\.0$', '') AS postal_code, region, product_id, category,
       sub_category, product_name, sales, quantity, discount, profit
FROM clean_order_lines
