-- Labels of every raw row, trimmed and title-cased.
SELECT row_id, array_to_string(list_transform(regexp_extract_all(lower(trim(ship_mode, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(w[1]) || w[2:]), '') AS ship_mode,
       array_to_string(list_transform(regexp_extract_all(lower(trim(segment, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(w[1]) || w[2:]), '') AS segment,
       array_to_string(list_transform(regexp_extract_all(lower(trim(region, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(w[1]) || w[2:]), '') AS region,
       array_to_string(list_transform(regexp_extract_all(lower(trim(category, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(w[1]) || w[2:]), '') AS category
FROM order_lines_raw
