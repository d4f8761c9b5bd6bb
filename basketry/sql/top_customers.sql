-- The ten customers with the largest spend over all their order lines.
WITH order_sums AS (
  SELECT order_id, SUM(total_price) AS amount FROM order_items GROUP BY order_id
), spending AS (
  SELECT customer_id, SUM(amount) AS spend
  FROM orders INNER JOIN order_sums ON order_id = id
  GROUP BY customer_id
)
SELECT id, name, CAST(spend AS DECIMAL(20,2)) AS total_amount_spend
FROM spending INNER JOIN customers ON id = customer_id
ORDER BY spend DESC, id
LIMIT 10;
