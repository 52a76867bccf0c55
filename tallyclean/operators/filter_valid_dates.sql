-- Raw rows whose two dates parse by shape and ship on or after the order date.
SELECT * FROM order_lines_raw
WHERE (CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(strptime(trim(ship_date, ' '), '%Y/%m/%d') AS DATE) END) >= (CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE) END)
