-- Every raw row left out of clean_order_lines, with the first reason that applies:
-- unparseable, bad_dates, or duplicate (another passing row of its row_id is kept: the one
-- whose raw text has the smallest hash).
WITH base AS (
    SELECT *, coalesce(row_id IS NOT NULL AND row_id >= 0
          AND regexp_full_match(trim(replace(replace(sales, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
          AND regexp_full_match(trim(replace(replace(profit, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
          AND regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
          AND regexp_full_match(trim(discount, ' '), '-?[0-9]+\.?[0-9]*'), false) AS ok
    FROM order_lines_raw
),
typed AS (
    SELECT *,
        CASE WHEN ok AND regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
             WHEN ok AND regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) END AS c_order_date,
        CASE WHEN ok AND regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
             WHEN ok AND regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(strptime(trim(ship_date, ' '), '%Y/%m/%d') AS DATE) END AS c_ship_date
    FROM base
),
staged AS (
    SELECT *, CASE WHEN NOT ok THEN 'unparseable'
                   WHEN NOT coalesce(c_order_date IS NOT NULL AND c_ship_date IS NOT NULL AND c_ship_date >= c_order_date, false)
                       THEN 'bad_dates' END AS stage
    FROM typed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY substr(md5(concat_ws(chr(31),
        coalesce(order_id, chr(1)), coalesce(order_date, chr(1)), coalesce(ship_date, chr(1)), coalesce(ship_mode, chr(1)),
        coalesce(customer_id, chr(1)), coalesce(customer_name, chr(1)), coalesce(segment, chr(1)), coalesce(country_region, chr(1)),
        coalesce(city, chr(1)), coalesce(state_province, chr(1)), coalesce(postal_code, chr(1)), coalesce(region, chr(1)),
        coalesce(product_id, chr(1)), coalesce(category, chr(1)), coalesce(sub_category, chr(1)), coalesce(product_name, chr(1)),
        coalesce(sales, chr(1)), coalesce(quantity, chr(1)), coalesce(discount, chr(1)), coalesce(profit, chr(1)))), 1, 16)) AS rn
    FROM staged WHERE stage IS NULL
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city,
       state_province, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
       discount, profit, stage AS reject_reason
FROM staged WHERE stage IS NOT NULL
UNION ALL
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city,
       state_province, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
       discount, profit, 'duplicate' AS reject_reason
FROM ranked WHERE rn > 1
