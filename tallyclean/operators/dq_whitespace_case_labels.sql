-- Raw rows whose ship mode, category or region is padded or lowercase.
SELECT row_id, ship_mode, category, region FROM order_lines_raw
WHERE trim(ship_mode, ' ') <> ship_mode OR ship_mode = lower(ship_mode)
   OR trim(category, ' ') <> category OR category = lower(category)
   OR trim(region, ' ') <> region OR region = lower(region)
