-- Identifiers of every raw row, trimmed and uppercased.
SELECT row_id, upper(trim(order_id, ' ')) AS order_id, upper(trim(customer_id, ' ')) AS customer_id,
       upper(trim(product_id, ' ')) AS product_id
FROM order_lines_raw
