-- Fact against silver by order year.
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
),
product AS (
    SELECT * FROM updated
    UNION ALL
    SELECT product_id, product_name, category, sub_category,
           (SELECT COALESCE(max(dim_product_key), 0) FROM product_dim)
             + row_number() OVER (ORDER BY product_id ASC NULLS LAST, product_name ASC NULLS LAST,
                                           category ASC NULLS LAST, sub_category ASC NULLS LAST) AS dim_product_key
    FROM fresh
),
dim_orders AS (SELECT order_id, CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST) AS INTEGER) AS dim_order_key
               FROM (SELECT DISTINCT order_id FROM silver)),
dim_location AS (SELECT *, CAST(row_number() OVER (ORDER BY country ASC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST,
                                city ASC NULLS LAST, postal_code ASC NULLS LAST) AS INTEGER) AS dim_location_key
                 FROM (SELECT DISTINCT country, region, state, city, TRY_CAST(postal_code AS INTEGER) AS postal_code FROM silver)),
dim_shipment AS (SELECT ship_mode, CAST(row_number() OVER (ORDER BY ship_mode ASC NULLS LAST) AS INTEGER) AS dim_shipment_key
                 FROM (SELECT DISTINCT ship_mode FROM silver)),
dim_customer AS (SELECT *, CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS INTEGER) AS dim_customer_key
                 FROM (SELECT customer_id, customer_name, segment AS customer_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 customer_name DESC NULLS LAST, segment DESC NULLS LAST) AS rn FROM silver)
  WHERE rn = 1)),
dim_date AS (SELECT dates, CAST(row_number() OVER (ORDER BY dates) AS INTEGER) AS dim_date_key FROM (SELECT DISTINCT d AS dates FROM (SELECT order_date AS d FROM silver UNION ALL SELECT ship_date FROM silver) WHERE d IS NOT NULL)),
fact AS (
    SELECT o.dim_order_key, od.dim_date_key AS dim_order_date_key, l.dim_location_key, sh.dim_shipment_key,
           sd.dim_date_key AS dim_shipment_date_key, c.dim_customer_key, p.dim_product_key,
           s.sales AS sales_amount, s.potential_delivery_charges, s.potential_selling_price,
           CAST(s.potential_quantities AS INTEGER) AS potential_quantities
    FROM silver s
    LEFT JOIN dim_orders o ON s.order_id IS NOT DISTINCT FROM o.order_id
    LEFT JOIN dim_date od ON s.order_date = od.dates
    LEFT JOIN dim_location l ON s.country IS NOT DISTINCT FROM l.country AND s.region IS NOT DISTINCT FROM l.region
         AND s.state IS NOT DISTINCT FROM l.state AND s.city IS NOT DISTINCT FROM l.city
         AND TRY_CAST(s.postal_code AS INTEGER) IS NOT DISTINCT FROM l.postal_code
    LEFT JOIN dim_shipment sh ON s.ship_mode IS NOT DISTINCT FROM sh.ship_mode
    LEFT JOIN dim_date sd ON s.ship_date = sd.dates
    LEFT JOIN dim_customer c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN product p ON s.product_id IS NOT DISTINCT FROM p.product_id
),
s AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS silver_lines,
             COALESCE(sum(sales), 0.0) AS silver_sales FROM silver GROUP BY ALL),
f AS (SELECT CAST(year(d.dates) AS INTEGER) AS order_year, count(*) AS fact_lines,
             COALESCE(sum(f.sales_amount), 0.0) AS fact_sales
      FROM fact f LEFT JOIN dim_date d ON f.dim_order_date_key = d.dim_date_key GROUP BY ALL)
SELECT COALESCE(s.order_year, f.order_year) AS order_year,
       COALESCE(s.silver_lines, 0) AS silver_lines, COALESCE(f.fact_lines, 0) AS fact_lines,
       COALESCE(s.silver_sales, 0.0) AS silver_sales, COALESCE(f.fact_sales, 0.0) AS fact_sales,
       COALESCE(s.silver_lines, 0) = COALESCE(f.fact_lines, 0)
         AND abs(COALESCE(s.silver_sales, 0.0) - COALESCE(f.fact_sales, 0.0))
             <= 1e-9 * greatest(abs(COALESCE(s.silver_sales, 0.0)), abs(COALESCE(f.fact_sales, 0.0))) AS agrees
FROM s FULL OUTER JOIN f ON s.order_year IS NOT DISTINCT FROM f.order_year
