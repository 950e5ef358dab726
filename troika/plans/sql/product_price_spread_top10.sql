-- The ten watchlisted products with the widest price spread.
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices WHERE product_id IN (SELECT product_id FROM watchlist)), s AS (
  SELECT product_id, CAST(max(value) - min(value) AS DECIMAL(18,2)) AS spread FROM v WHERE value IS NOT NULL GROUP BY product_id
), t AS (SELECT CAST(row_number() OVER (ORDER BY spread DESC, product_id) AS INTEGER) AS rank, product_id, spread FROM s)
SELECT t.rank, t.product_id, n.product_name, t.spread FROM t
LEFT JOIN (SELECT product_id, min(product) AS product_name FROM products GROUP BY product_id) n USING (product_id)
WHERE t.rank <= 10
