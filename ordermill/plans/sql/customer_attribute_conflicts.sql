-- Customers with more than one name or segment.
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
t AS (SELECT customer_id, customer_name, segment, count(*) AS line_count, max(order_date) AS last_order_date
      FROM silver GROUP BY customer_id, customer_name, segment)
SELECT customer_id, customer_name, segment, line_count, last_order_date
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS k FROM t) WHERE k > 1
