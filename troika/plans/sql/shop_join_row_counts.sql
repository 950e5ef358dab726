-- Row counts of the shop tables and of their inner join.
SELECT (SELECT count(*) FROM shop_products) AS product_rows, (SELECT count(*) FROM shop_prices) AS price_rows,
       (SELECT count(*) FROM shop_products p JOIN shop_prices c ON p.product_id = c.product_id) AS joined_rows
