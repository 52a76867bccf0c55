-- What the default injection plan asks of order_lines_source: seed, row counts, number
-- of defect kinds and instances, and the requested count of each kind.
SELECT CAST(42 AS BIGINT) AS seed,
       CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) + 60 AS BIGINT) AS dirty_rows,
       CAST(16 AS BIGINT) AS defect_types,
       CAST(700 AS BIGINT) AS defect_instances,
       CAST(MAP {
           'negative_sales': 60, 'negative_quantity': 45, 'negative_discount': 30,
           'currency_formatted_sales': 50, 'null_markers_customer_name': 30, 'null_markers_postal_code': 30,
           'null_markers_state/province': 25, 'mixed_order_date_formats': 50, 'mixed_ship_date_formats': 50,
           'whitespace_and_case_ship mode': 50, 'whitespace_and_case_category': 50, 'whitespace_and_case_region': 50,
           'malformed_order_id': 40, 'malformed_customer_id': 40, 'malformed_product_id': 40, 'duplicate_rows': 60
       } AS MAP(VARCHAR, BIGINT)) AS defects_by_type
FROM order_lines_source
