-- Raw rows whose customer id, trimmed and uppercased, has the wrong shape.
SELECT row_id, customer_id FROM order_lines_raw
WHERE NOT regexp_full_match(upper(trim(customer_id, ' ')), '[A-Z]{2}-[0-9]+')
