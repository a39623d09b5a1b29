-- Ranked distinct values of the ten descriptive columns.
WITH t1 AS (
    SELECT DISTINCT * FROM order_lines
    WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL)
)
SELECT 'country' AS column_name, CAST(country AS VARCHAR) AS value,
       row_number() OVER (ORDER BY country ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT country FROM t1)
UNION ALL
SELECT 'region' AS column_name, CAST(region AS VARCHAR) AS value,
       row_number() OVER (ORDER BY region ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT region FROM t1)
UNION ALL
SELECT 'state' AS column_name, CAST(state AS VARCHAR) AS value,
       row_number() OVER (ORDER BY state ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT state FROM t1)
UNION ALL
SELECT 'city' AS column_name, CAST(city AS VARCHAR) AS value,
       row_number() OVER (ORDER BY city ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT city FROM t1)
UNION ALL
SELECT 'segment' AS column_name, CAST(segment AS VARCHAR) AS value,
       row_number() OVER (ORDER BY segment ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT segment FROM t1)
UNION ALL
SELECT 'category' AS column_name, CAST(category AS VARCHAR) AS value,
       row_number() OVER (ORDER BY category ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT category FROM t1)
UNION ALL
SELECT 'sub_category' AS column_name, CAST(sub_category AS VARCHAR) AS value,
       row_number() OVER (ORDER BY sub_category ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT sub_category FROM t1)
UNION ALL
SELECT 'sales' AS column_name, CAST(sales AS VARCHAR) AS value,
       row_number() OVER (ORDER BY sales ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT sales FROM t1)
UNION ALL
SELECT 'product_name' AS column_name, CAST(product_name AS VARCHAR) AS value,
       row_number() OVER (ORDER BY product_name ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT product_name FROM t1)
UNION ALL
SELECT 'customer_name' AS column_name, CAST(customer_name AS VARCHAR) AS value,
       row_number() OVER (ORDER BY customer_name ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT customer_name FROM t1)
