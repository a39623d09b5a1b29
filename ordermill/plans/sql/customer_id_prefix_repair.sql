-- Proposed customer IDs for the initials mismatches.
WITH t1 AS (
    SELECT DISTINCT * FROM order_lines
    WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL)
), t2 AS (
    SELECT * REPLACE (CASE WHEN starts_with(order_id, 'CA') THEN 'US' || substr(order_id, 3) ELSE order_id END AS order_id) FROM t1
),
m AS (
    SELECT DISTINCT customer_id, customer_name FROM t2
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
      AND split_part(customer_id, '-', 1) <> left(string_split(customer_name, ' ')[1], 1) || left(string_split(customer_name, ' ')[-1], 1)
)
SELECT customer_id, customer_name,
       left(string_split(customer_name, ' ')[1], 1) || left(string_split(customer_name, ' ')[-1], 1) || CASE WHEN strpos(customer_id, '-') > 0 THEN substr(customer_id, strpos(customer_id, '-')) ELSE '' END
         AS repaired_id
FROM m
