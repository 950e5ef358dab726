-- Product ids with two or more distinct names.
WITH g AS (SELECT product_id, count(DISTINCT product) AS names FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product) >= 2)
SELECT product_id, names, product_id IN (SELECT product_id FROM watchlist) AS watchlisted FROM g
