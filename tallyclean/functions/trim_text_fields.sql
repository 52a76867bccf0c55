-- Free-text fields of every raw row with U+0020 spaces trimmed.
SELECT row_id, trim(customer_name, ' ') AS customer_name, trim(country_region, ' ') AS country_region,
       trim(city, ' ') AS city, trim(state_province, ' ') AS state_province, trim(sub_category, ' ') AS sub_category,
       trim(product_name, ' ') AS product_name
FROM order_lines_raw
