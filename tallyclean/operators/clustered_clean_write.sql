-- clean_order_lines with its order month.
SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM clean_order_lines
