-- Extract rows dropped as test data, with the reason.
SELECT row_id, customer_id, customer_name,
       CASE WHEN customer_name IS NULL THEN 'null_name'
            WHEN contains(lower(customer_name), 'test') THEN 'test'
            WHEN contains(lower(customer_name), 'sample') THEN 'sample'
            WHEN contains(lower(customer_name), 'demo') THEN 'demo'
            WHEN contains(lower(customer_name), 'example') THEN 'example' END AS reason
FROM order_lines
WHERE customer_name IS NULL OR regexp_matches(lower(customer_name), 'test|sample|demo|example')
