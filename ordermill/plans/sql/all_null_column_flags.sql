-- Columns of the deduplicated extract with no value.
WITH t1 AS (
    SELECT DISTINCT * FROM order_lines
    WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL)
)
SELECT 'row_id' AS column_name, count(row_id) = 0 AS all_null FROM t1
UNION ALL
SELECT 'order_id' AS column_name, count(order_id) = 0 AS all_null FROM t1
UNION ALL
SELECT 'order_date' AS column_name, count(order_date) = 0 AS all_null FROM t1
UNION ALL
SELECT 'ship_date' AS column_name, count(ship_date) = 0 AS all_null FROM t1
UNION ALL
SELECT 'ship_mode' AS column_name, count(ship_mode) = 0 AS all_null FROM t1
UNION ALL
SELECT 'customer_id' AS column_name, count(customer_id) = 0 AS all_null FROM t1
UNION ALL
SELECT 'customer_name' AS column_name, count(customer_name) = 0 AS all_null FROM t1
UNION ALL
SELECT 'segment' AS column_name, count(segment) = 0 AS all_null FROM t1
UNION ALL
SELECT 'country' AS column_name, count(country) = 0 AS all_null FROM t1
UNION ALL
SELECT 'city' AS column_name, count(city) = 0 AS all_null FROM t1
UNION ALL
SELECT 'state' AS column_name, count(state) = 0 AS all_null FROM t1
UNION ALL
SELECT 'postal_code' AS column_name, count(postal_code) = 0 AS all_null FROM t1
UNION ALL
SELECT 'region' AS column_name, count(region) = 0 AS all_null FROM t1
UNION ALL
SELECT 'product_id' AS column_name, count(product_id) = 0 AS all_null FROM t1
UNION ALL
SELECT 'category' AS column_name, count(category) = 0 AS all_null FROM t1
UNION ALL
SELECT 'sub_category' AS column_name, count(sub_category) = 0 AS all_null FROM t1
UNION ALL
SELECT 'product_name' AS column_name, count(product_name) = 0 AS all_null FROM t1
UNION ALL
SELECT 'sales' AS column_name, count(sales) = 0 AS all_null FROM t1
