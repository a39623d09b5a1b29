-- Sales over the sub-category's cheapest sale, rounded after 15 significant digits.
SELECT category, sub_category, product_name, city, max_sales, min_sales,
       CASE WHEN min_sales <> 0 AND sales IS NOT NULL
            THEN CAST(round(CAST(printf('%.14e', sales / min_sales) AS DECIMAL(38, 18))) AS DECIMAL(38, 0)) END AS quantity
FROM (
    SELECT *, max(sales) OVER (PARTITION BY category, sub_category) AS max_sales,
              min(sales) OVER (PARTITION BY category, sub_category) AS min_sales
    FROM order_lines)
