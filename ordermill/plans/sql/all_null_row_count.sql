-- Rows NULL in all 18 columns.
SELECT CAST(count(*) FILTER (WHERE row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL) AS BIGINT) AS all_null_rows FROM order_lines
