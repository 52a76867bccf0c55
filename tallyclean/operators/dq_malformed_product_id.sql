-- Raw rows whose product id, trimmed and uppercased, has the wrong shape.
SELECT row_id, product_id FROM order_lines_raw
WHERE NOT regexp_full_match(upper(trim(product_id, ' ')), '(?s).{2,}-.{2}-[0-9]+')
