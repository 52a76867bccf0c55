-- Customers with more than one region or segment in the clean table.
SELECT customer_id, coalesce(list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)), []) AS regions,
       coalesce(list_sort(list(DISTINCT segment) FILTER (WHERE segment IS NOT NULL)), []) AS segments
FROM clean_order_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT region) > 1 OR count(DISTINCT segment) > 1
