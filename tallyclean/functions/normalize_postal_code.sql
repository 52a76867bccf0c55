-- Postal codes of every raw row, trimmed, less one final '.0'.
SELECT row_id, regexp_replace(trim(postal_code, ' '), '\.0$', '') AS postal_code FROM order_lines_raw
