-- The typed source sheet as text: ISO dates, plain integers, numbers as their shortest
-- round-trip decimal text, other text unchanged.
SELECT row_id, order_id, strftime(order_date, '%Y-%m-%d') AS order_date, strftime(ship_date, '%Y-%m-%d') AS ship_date,
       ship_mode, customer_id, customer_name, segment, country_region, city, state_province,
       CAST(postal_code AS VARCHAR) AS postal_code, region, product_id, category, sub_category, product_name,
       CAST(sales AS VARCHAR) AS sales, CAST(quantity AS VARCHAR) AS quantity, CAST(discount AS VARCHAR) AS discount,
       CAST(profit AS VARCHAR) AS profit
FROM order_lines_source
