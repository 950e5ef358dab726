-- One row per product in both tables: smallest description, lowest price.
SELECT p.product_id, p.description, c.price
FROM (SELECT product_id, min(description) AS description FROM shop_products GROUP BY product_id) p
JOIN (SELECT product_id, min(price) AS price FROM shop_prices GROUP BY product_id) c USING (product_id)
