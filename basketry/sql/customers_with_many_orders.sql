-- Customers with more than five orders, orders without lines included.
SELECT c.id, c.name, n.total_orders
FROM (SELECT customer_id, COUNT(*) AS total_orders FROM orders GROUP BY customer_id) n
JOIN customers c ON c.id = n.customer_id
WHERE n.total_orders > 5;
