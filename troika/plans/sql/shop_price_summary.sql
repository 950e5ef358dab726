-- Per product with prices: count, cheapest, dearest and mean price.
SELECT p.product_id, p.description, s.price_cnt, s.min_price, s.max_price, s.avg_price
FROM shop_products p JOIN (SELECT product_id, count(price) AS price_cnt, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
                           FROM shop_prices GROUP BY product_id) s USING (product_id)
