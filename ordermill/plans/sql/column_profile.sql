-- One-pass profile of every column of the extract.
SELECT 'row_id' AS column_name, count(*) AS row_count, CAST(count(*) - count(row_id) AS BIGINT) AS nulls, count(DISTINCT row_id) AS distinct_values, CAST(min(row_id) AS VARCHAR) AS min_value, CAST(max(row_id) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS row_count, CAST(count(*) - count(order_id) AS BIGINT) AS nulls, count(DISTINCT order_id) AS distinct_values, CAST(min(order_id) AS VARCHAR) AS min_value, CAST(max(order_id) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS row_count, CAST(count(*) - count(order_date) AS BIGINT) AS nulls, count(DISTINCT order_date) AS distinct_values, CAST(min(order_date) AS VARCHAR) AS min_value, CAST(max(order_date) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'ship_date' AS column_name, count(*) AS row_count, CAST(count(*) - count(ship_date) AS BIGINT) AS nulls, count(DISTINCT ship_date) AS distinct_values, CAST(min(ship_date) AS VARCHAR) AS min_value, CAST(max(ship_date) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) AS row_count, CAST(count(*) - count(ship_mode) AS BIGINT) AS nulls, count(DISTINCT ship_mode) AS distinct_values, CAST(min(ship_mode) AS VARCHAR) AS min_value, CAST(max(ship_mode) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS row_count, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, count(DISTINCT customer_id) AS distinct_values, CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, count(*) AS row_count, CAST(count(*) - count(customer_name) AS BIGINT) AS nulls, count(DISTINCT customer_name) AS distinct_values, CAST(min(customer_name) AS VARCHAR) AS min_value, CAST(max(customer_name) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, count(*) AS row_count, CAST(count(*) - count(segment) AS BIGINT) AS nulls, count(DISTINCT segment) AS distinct_values, CAST(min(segment) AS VARCHAR) AS min_value, CAST(max(segment) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'country' AS column_name, count(*) AS row_count, CAST(count(*) - count(country) AS BIGINT) AS nulls, count(DISTINCT country) AS distinct_values, CAST(min(country) AS VARCHAR) AS min_value, CAST(max(country) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'city' AS column_name, count(*) AS row_count, CAST(count(*) - count(city) AS BIGINT) AS nulls, count(DISTINCT city) AS distinct_values, CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'state' AS column_name, count(*) AS row_count, CAST(count(*) - count(state) AS BIGINT) AS nulls, count(DISTINCT state) AS distinct_values, CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'postal_code' AS column_name, count(*) AS row_count, CAST(count(*) - count(postal_code) AS BIGINT) AS nulls, count(DISTINCT postal_code) AS distinct_values, CAST(min(postal_code) AS VARCHAR) AS min_value, CAST(max(postal_code) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'region' AS column_name, count(*) AS row_count, CAST(count(*) - count(region) AS BIGINT) AS nulls, count(DISTINCT region) AS distinct_values, CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS row_count, CAST(count(*) - count(product_id) AS BIGINT) AS nulls, count(DISTINCT product_id) AS distinct_values, CAST(min(product_id) AS VARCHAR) AS min_value, CAST(max(product_id) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'category' AS column_name, count(*) AS row_count, CAST(count(*) - count(category) AS BIGINT) AS nulls, count(DISTINCT category) AS distinct_values, CAST(min(category) AS VARCHAR) AS min_value, CAST(max(category) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'sub_category' AS column_name, count(*) AS row_count, CAST(count(*) - count(sub_category) AS BIGINT) AS nulls, count(DISTINCT sub_category) AS distinct_values, CAST(min(sub_category) AS VARCHAR) AS min_value, CAST(max(sub_category) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, count(*) AS row_count, CAST(count(*) - count(product_name) AS BIGINT) AS nulls, count(DISTINCT product_name) AS distinct_values, CAST(min(product_name) AS VARCHAR) AS min_value, CAST(max(product_name) AS VARCHAR) AS max_value FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, count(*) AS row_count, CAST(count(*) - count(sales) AS BIGINT) AS nulls, count(DISTINCT sales) AS distinct_values, CAST(min(sales) AS VARCHAR) AS min_value, CAST(max(sales) AS VARCHAR) AS max_value FROM order_lines
