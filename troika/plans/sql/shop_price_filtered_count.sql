-- Joined rows for the two smallest product ids.
WITH ids AS (SELECT min(product_id) AS a, (SELECT min(product_id) FROM shop_products WHERE product_id > (SELECT min(product_id) FROM shop_products)) AS b FROM shop_products)
SELECT ids.a AS id_a, ids.b AS id_b,
       (SELECT count(*) FROM shop_products p JOIN shop_prices c ON p.product_id = c.product_id WHERE p.product_id IN (ids.a, ids.b)) AS matched_rows
FROM ids
