-- Rows in groups of exact repeats.
SELECT CAST(COALESCE(sum(n), 0) AS BIGINT) AS duplicated_rows
FROM (SELECT count(*) AS n FROM order_lines GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales HAVING count(*) > 1)
