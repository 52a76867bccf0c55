-- The clean table, in DuckDB SQL: parse guards, repairs, date filter, then one row per
-- row_id, keeping the row whose raw text has the smallest hash.
WITH guarded AS (
    SELECT *, substr(md5(concat_ws(chr(31),
        coalesce(order_id, chr(1)), coalesce(order_date, chr(1)), coalesce(ship_date, chr(1)), coalesce(ship_mode, chr(1)),
        coalesce(customer_id, chr(1)), coalesce(customer_name, chr(1)), coalesce(segment, chr(1)), coalesce(country_region, chr(1)),
        coalesce(city, chr(1)), coalesce(state_province, chr(1)), coalesce(postal_code, chr(1)), coalesce(region, chr(1)),
        coalesce(product_id, chr(1)), coalesce(category, chr(1)), coalesce(sub_category, chr(1)), coalesce(product_name, chr(1)),
        coalesce(sales, chr(1)), coalesce(quantity, chr(1)), coalesce(discount, chr(1)), coalesce(profit, chr(1)))), 1, 16) AS preferred
    FROM order_lines_raw
    WHERE row_id IS NOT NULL AND row_id >= 0
      AND regexp_full_match(trim(replace(replace(sales, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
      AND regexp_full_match(trim(replace(replace(profit, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
      AND regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
      AND regexp_full_match(trim(discount, ' '), '-?[0-9]+\.?[0-9]*')
),
repaired AS (
    SELECT
        preferred,
        row_id,
        upper(trim(order_id, ' ')) AS order_id,
        CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(strptime(trim(ship_date, ' '), '%Y/%m/%d') AS DATE) END AS ship_date,
        array_to_string(list_transform(regexp_extract_all(lower(trim(ship_mode, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda w: upper(w[1]) || w[2:]), '') AS ship_mode,
        upper(trim(customer_id, ' ')) AS customer_id,
        trim(customer_name, ' ') AS customer_name,
        array_to_string(list_transform(regexp_extract_all(lower(trim(segment, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda w: upper(w[1]) || w[2:]), '') AS segment,
        trim(country_region, ' ') AS country_region,
        trim(city, ' ') AS city,
        trim(state_province, ' ') AS state_province,
        regexp_replace(trim(postal_code, ' '), '\.0$', '') AS postal_code,
        array_to_string(list_transform(regexp_extract_all(lower(trim(region, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda w: upper(w[1]) || w[2:]), '') AS region,
        upper(trim(product_id, ' ')) AS product_id,
        array_to_string(list_transform(regexp_extract_all(lower(trim(category, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda w: upper(w[1]) || w[2:]), '') AS category,
        trim(sub_category, ' ') AS sub_category,
        trim(product_name, ' ') AS product_name,
        abs(CAST(trim(replace(replace(sales, '$', ''), ',', ''), ' ') AS DECIMAL(14, 4))) AS sales,
        abs(CAST(trim(quantity, ' ') AS INTEGER)) AS quantity,
        abs(CAST(trim(discount, ' ') AS DECIMAL(6, 4))) AS discount,
        CAST(trim(replace(replace(profit, '$', ''), ',', ''), ' ') AS DECIMAL(14, 4)) AS profit
    FROM guarded
),
dated AS (
    SELECT * FROM repaired
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date >= order_date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY preferred) AS rn
    FROM dated
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country_region, city, state_province, postal_code, region, product_id, category, sub_category,
       product_name, sales, quantity, discount, profit
FROM ranked
WHERE rn = 1
