-- Per watchlisted product: named or not, readable price rows and distinct cities pricing it.
WITH w AS (SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL),
v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices),
p AS (SELECT product_id, count(*) AS price_rows, count(DISTINCT city_id) AS cities FROM v WHERE value IS NOT NULL GROUP BY product_id)
SELECT w.product_id, w.product_id IN (SELECT product_id FROM products) AS named,
       coalesce(p.price_rows, 0) AS price_rows, coalesce(p.cities, 0) AS cities
FROM w LEFT JOIN p USING (product_id)
