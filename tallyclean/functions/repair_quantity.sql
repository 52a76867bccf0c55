-- Quantity of every raw row as its absolute whole number, null when unshaped.
SELECT row_id, CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]+') THEN abs(CAST(trim(quantity, ' ') AS INTEGER)) END AS quantity
FROM order_lines_raw
