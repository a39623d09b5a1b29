-- Bronze rows sold at the lowest amount of their sub-category.
WITH extremes AS (
    SELECT category AS c, sub_category AS s, min(sales) AS lowest, max(sales) AS highest
    FROM order_lines
    GROUP BY ALL
)
SELECT category, sub_category, product_name, city,
       highest AS max_sales, lowest AS min_sales, 0.0::DOUBLE AS delievery_charges
FROM order_lines
JOIN extremes ON category IS NOT DISTINCT FROM c AND sub_category IS NOT DISTINCT FROM s AND sales = lowest
