-- The product upsert where new products take the view's numbers.
WITH cleaned AS (
    SELECT row_id,
           CASE WHEN starts_with(order_id, 'CA') THEN 'US' || substr(order_id, 3) ELSE order_id END AS order_id,
           CAST(strptime(order_date, '%d/%m/%Y') AS DATE) AS order_date,
           CAST(strptime(ship_date, '%d/%m/%Y') AS DATE) AS ship_date,
           ship_mode, customer_id, customer_name, segment, country, city, state,
           postal_code, region, product_id, category, sub_category, product_name,
           round(sales * 100) / 100 AS sales
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE customer_name IS NOT NULL
      AND NOT regexp_matches(lower(customer_name), 'test|sample|demo|example')
),
latest AS (
    SELECT * EXCLUDE (rn, row_id) REPLACE (COALESCE(CAST(CAST(postal_code AS BIGINT) AS VARCHAR), 'N/A') AS postal_code)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY order_date DESC NULLS LAST, row_id DESC NULLS LAST, row_id DESC NULLS LAST, order_date DESC NULLS LAST, ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST, product_name DESC NULLS LAST, sales DESC NULLS LAST) AS rn
        FROM cleaned)
    WHERE rn = 1
),
prices AS (
    SELECT category, sub_category, round(min(sales) * 100) / 100 AS price
    FROM latest GROUP BY category, sub_category
),
silver AS (
    SELECT l.*, p.price AS potential_selling_price,
           l.sales - p.price AS potential_delivery_charges,
           CASE WHEN p.price <> 0 THEN CAST(ceil(l.sales / p.price) AS DOUBLE) END AS potential_quantities
    FROM latest l
    LEFT JOIN prices p
      ON l.category IS NOT DISTINCT FROM p.category AND l.sub_category IS NOT DISTINCT FROM p.sub_category
),
view_rows AS (
    SELECT *, CAST(row_number() OVER (ORDER BY product_id ASC NULLS LAST, product_name ASC NULLS FIRST,
                                      category ASC NULLS FIRST, sub_category ASC NULLS FIRST) AS INTEGER) AS dim_product_key
    FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM silver)
),
src AS (
    SELECT product_id, product_name, category, sub_category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM silver))
    WHERE rn = 1
),
updated AS (
    SELECT d.product_id,
           CASE WHEN s.hit THEN s.product_name ELSE d.product_name END AS product_name,
           CASE WHEN s.hit THEN s.category ELSE d.category END AS category,
           CASE WHEN s.hit THEN s.sub_category ELSE d.sub_category END AS sub_category,
           d.dim_product_key
    FROM product_dim d
    LEFT JOIN (SELECT *, true AS hit FROM src) s ON d.product_id IS NOT DISTINCT FROM s.product_id
),
fresh AS (
    SELECT * FROM src s
    WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id IS NOT DISTINCT FROM s.product_id)
)
SELECT * FROM updated
UNION ALL
SELECT f.product_id, f.product_name, f.category, f.sub_category, CAST(v.dim_product_key AS BIGINT) AS dim_product_key
FROM fresh f
JOIN view_rows v
  ON f.product_id IS NOT DISTINCT FROM v.product_id AND f.product_name IS NOT DISTINCT FROM v.product_name
 AND f.category IS NOT DISTINCT FROM v.category AND f.sub_category IS NOT DISTINCT FROM v.sub_category
