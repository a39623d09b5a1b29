-- Rounded excess of each latest line over its sub-category's cheapest sale.
WITH t1 AS (
    SELECT DISTINCT * FROM order_lines
    WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL)
), t2 AS (
    SELECT * REPLACE (CASE WHEN starts_with(order_id, 'CA') THEN 'US' || substr(order_id, 3) ELSE order_id END AS order_id) FROM t1
), t3 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY try_strptime(order_date, '%d/%m/%Y') DESC NULLS LAST, row_id DESC NULLS LAST, row_id DESC NULLS LAST, order_date DESC NULLS LAST, ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST, product_name DESC NULLS LAST, sales DESC NULLS LAST) AS rn
        FROM t2)
    WHERE rn = 1
), gm AS (SELECT category, sub_category, min(sales) AS m FROM t3 GROUP BY category, sub_category)
SELECT t3.order_id, t3.product_id, t3.category, t3.sub_category, t3.product_name, t3.city, t3.sales,
       round((t3.sales - gm.m) * 100) / 100 AS potential_delivery_charge
FROM t3 LEFT JOIN gm ON t3.category IS NOT DISTINCT FROM gm.category AND t3.sub_category IS NOT DISTINCT FROM gm.sub_category
