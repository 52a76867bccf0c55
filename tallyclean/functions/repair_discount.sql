-- Discount of every raw row as its absolute value at four places, null when unshaped.
SELECT row_id, CASE WHEN regexp_full_match(trim(discount, ' '), '-?[0-9]+\.?[0-9]*')
                    THEN abs(CAST(trim(discount, ' ') AS DECIMAL(6, 4))) END AS discount
FROM order_lines_raw
