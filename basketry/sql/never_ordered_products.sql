-- Products that no order line names; sold ids are made distinct first.
SELECT id, name
FROM products
LEFT ANTI JOIN (SELECT DISTINCT product_id FROM order_items) AS sold ON sold.product_id = id;
