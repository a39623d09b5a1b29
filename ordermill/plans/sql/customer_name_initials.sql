-- Initials of every distinct customer name.
SELECT customer_name, left(string_split(customer_name, ' ')[1], 1) || left(string_split(customer_name, ' ')[-1], 1) AS initials
FROM (SELECT DISTINCT customer_name FROM order_lines WHERE customer_name IS NOT NULL)
