-- Raw rows whose trimmed sales is '$' followed by at least one character.
SELECT row_id, sales FROM order_lines_raw
WHERE starts_with(trim(sales, ' '), '$') AND length(trim(sales, ' ')) > 1
