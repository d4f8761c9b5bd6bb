-- Largest order total per customer (an order, not a line).
WITH order_sums AS (
  SELECT order_id, SUM(total_price) AS amount FROM order_items GROUP BY order_id
), largest AS (
  SELECT customer_id, CAST(MAX(amount) AS DECIMAL(20,2)) AS most_expensive_order
  FROM orders INNER JOIN order_sums ON order_id = id
  GROUP BY customer_id
)
SELECT id, name, most_expensive_order
FROM largest INNER JOIN customers ON id = customer_id
ORDER BY most_expensive_order DESC, id;
