-- The ten products with the most stored line revenue, with current price.
SELECT p.id, p.name, p.price, CAST(r.revenue AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT product_id, SUM(total_price) AS revenue FROM order_items GROUP BY product_id) r
JOIN products p ON p.id = r.product_id
ORDER BY total_revenue DESC, p.id
LIMIT 10;
