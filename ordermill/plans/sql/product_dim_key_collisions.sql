-- Product dimension rows whose key is shared.
SELECT dim_product_key, product_id, product_name, key_count FROM (
    SELECT *, count(*) OVER (PARTITION BY dim_product_key) AS key_count FROM product_dim)
WHERE key_count > 1
