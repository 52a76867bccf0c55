-- Sales (absolute) and profit (signed) of every raw row as decimals, null when unshaped.
SELECT row_id,
       CASE WHEN regexp_full_match(trim(replace(replace(sales, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
            THEN abs(CAST(trim(replace(replace(sales, '$', ''), ',', ''), ' ') AS DECIMAL(14, 4))) END AS sales,
       CASE WHEN regexp_full_match(trim(replace(replace(profit, '$', ''), ',', ''), ' '), '-?[0-9]+\.?[0-9]*')
            THEN CAST(trim(replace(replace(profit, '$', ''), ',', ''), ' ') AS DECIMAL(14, 4)) END AS profit
FROM order_lines_raw
