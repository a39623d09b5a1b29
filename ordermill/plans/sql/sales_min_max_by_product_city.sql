-- Sale extremes per category, sub-category, product and city.
SELECT category, sub_category, product_name, city, max(sales) AS m_sales, min(sales) AS min_sales
FROM order_lines GROUP BY category, sub_category, product_name, city
