-- Raw rows whose postal code is null or a null marker.
SELECT row_id, postal_code FROM order_lines_raw
WHERE lower(trim(coalesce(postal_code, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')
