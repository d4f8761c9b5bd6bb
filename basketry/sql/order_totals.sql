-- The total of every order that has lines.
SELECT order_id, CAST(SUM(total_price) AS DECIMAL(20,2)) AS order_total
FROM order_items
GROUP BY order_id;
