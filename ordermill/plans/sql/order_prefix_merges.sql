-- Orders seen under both country prefixes.
SELECT 'US' || substr(order_id, 3) AS merged_id,
       CAST(count(*) FILTER (WHERE starts_with(order_id, 'CA')) AS BIGINT) AS ca_rows,
       CAST(count(*) FILTER (WHERE starts_with(order_id, 'US')) AS BIGINT) AS us_rows
FROM order_lines
WHERE starts_with(order_id, 'CA') OR starts_with(order_id, 'US')
GROUP BY substr(order_id, 3)
HAVING ca_rows > 0 AND us_rows > 0
