-- NULL values per column.
WITH t1 AS (
    SELECT DISTINCT * FROM order_lines
    WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL)
)
SELECT 'row_id' AS column_name, CAST(count(*) - count(row_id) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'order_id' AS column_name, CAST(count(*) - count(order_id) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'order_date' AS column_name, CAST(count(*) - count(order_date) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'ship_date' AS column_name, CAST(count(*) - count(ship_date) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'ship_mode' AS column_name, CAST(count(*) - count(ship_mode) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'customer_id' AS column_name, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'customer_name' AS column_name, CAST(count(*) - count(customer_name) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'segment' AS column_name, CAST(count(*) - count(segment) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'country' AS column_name, CAST(count(*) - count(country) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'state' AS column_name, CAST(count(*) - count(state) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'postal_code' AS column_name, CAST(count(*) - count(postal_code) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'region' AS column_name, CAST(count(*) - count(region) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(*) - count(product_id) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'category' AS column_name, CAST(count(*) - count(category) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'sub_category' AS column_name, CAST(count(*) - count(sub_category) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) - count(product_name) AS BIGINT) AS nulls FROM t1
UNION ALL
SELECT 'sales' AS column_name, CAST(count(*) - count(sales) AS BIGINT) AS nulls FROM t1
