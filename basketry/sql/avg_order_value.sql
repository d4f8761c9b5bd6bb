-- Mean order total per customer over orders that have lines.
WITH order_sums AS (
  SELECT order_id, SUM(total_price) AS amount FROM order_items GROUP BY order_id
), means AS (
  SELECT customer_id, CAST(ROUND(AVG(amount), 6) AS DECIMAL(24,6)) AS average_order_value
  FROM orders INNER JOIN order_sums ON order_id = id
  GROUP BY customer_id
)
SELECT id, name, average_order_value
FROM means INNER JOIN customers ON id = customer_id
ORDER BY average_order_value DESC, id;
