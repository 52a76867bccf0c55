-- Raw rows whose customer name is null or a null marker.
SELECT row_id, customer_name FROM order_lines_raw
WHERE lower(trim(coalesce(customer_name, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')
