-- Raw rows whose order ID starts with CA.
SELECT * FROM order_lines WHERE starts_with(order_id, 'CA')
