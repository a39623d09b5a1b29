-- The three bronze rows with the smallest row IDs.
SELECT * FROM order_lines
ORDER BY row_id ASC NULLS LAST, order_id ASC NULLS LAST, order_date ASC NULLS LAST, ship_date ASC NULLS LAST, ship_mode ASC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST, segment ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postal_code ASC NULLS LAST, region ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST, product_name ASC NULLS LAST, sales ASC NULLS LAST
LIMIT 3
