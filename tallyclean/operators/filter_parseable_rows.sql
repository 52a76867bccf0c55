-- Raw rows whose key and four measures parse; all raw columns unchanged.
SELECT * FROM order_lines_raw
WHERE row_id IS NOT NULL AND row_id >= 0
  AND regexp_full_match(trim(replace(replace(sales, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
  AND regexp_full_match(trim(replace(replace(profit, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
  AND regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
  AND regexp_full_match(trim(discount, ' '), '-?[0-9]+\.?[0-9]*')
