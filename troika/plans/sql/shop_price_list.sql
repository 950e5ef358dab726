-- Inner join of shop products and prices.
SELECT p.product_id, p.description, c.price FROM shop_products p JOIN shop_prices c ON p.product_id = c.product_id
