-- Raw rows whose trimmed sales is a negative number, possibly with '$' and ','.
SELECT row_id, sales FROM order_lines_raw
WHERE starts_with(trim(sales, ' '), '-') AND regexp_full_match(translate(trim(sales, ' '), '$,-', ''), '[0-9]+\.?[0-9]*')
