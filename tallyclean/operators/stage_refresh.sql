-- The stage saved twice reads back as one copy of clean_order_lines.
SELECT * FROM clean_order_lines
