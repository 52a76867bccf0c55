-- The ten quality counts of order_lines_raw, one row per check.
WITH counts AS (
    SELECT
        count(*) FILTER (WHERE starts_with(trim(sales, ' '), '-')
                         AND regexp_full_match(translate(trim(sales, ' '), '$,-', ''), '[0-9]+\.?[0-9]*')) AS negative_sales,
        count(*) FILTER (WHERE starts_with(trim(sales, ' '), '$') AND length(trim(sales, ' ')) > 1) AS currency_formatted_sales,
        count(*) FILTER (WHERE lower(trim(coalesce(customer_name, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')) AS null_customer_name,
        count(*) FILTER (WHERE lower(trim(coalesce(postal_code, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none')) AS null_postal_code,
        count(*) FILTER (WHERE regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            OR regexp_full_match(trim(ship_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')) AS mixed_date_formats,
        count(*) FILTER (WHERE trim(ship_mode, ' ') <> ship_mode OR ship_mode = lower(ship_mode)
                            OR trim(category, ' ') <> category OR category = lower(category)
                            OR trim(region, ' ') <> region OR region = lower(region)) AS whitespace_case_labels,
        count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(order_id, ' ')), '[A-Z]{2}-[0-9]{4}-[0-9]+')) AS malformed_order_id,
        count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(customer_id, ' ')), '[A-Z]{2}-[0-9]+')) AS malformed_customer_id,
        count(*) FILTER (WHERE NOT regexp_full_match(upper(trim(product_id, ' ')), '(?s).{2,}-.{2}-[0-9]+')) AS malformed_product_id,
        count(*) - count(DISTINCT row_id) AS duplicate_rows
    FROM order_lines_raw
),
stacked AS (
    UNPIVOT counts ON negative_sales, currency_formatted_sales, null_customer_name, null_postal_code,
        mixed_date_formats, whitespace_case_labels, malformed_order_id, malformed_customer_id,
        malformed_product_id, duplicate_rows
    INTO NAME defect_type VALUE issue_count
)
SELECT defect_type, CAST(issue_count AS BIGINT) AS issue_count, CAST(issue_count AS BIGINT) AS detected
FROM stacked
