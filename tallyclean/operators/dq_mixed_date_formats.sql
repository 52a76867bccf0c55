-- Raw rows with a month/day/year order date or a year/month/day ship date.
SELECT row_id, order_date, ship_date FROM order_lines_raw
WHERE regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
   OR regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
