-- Per price-side city: average ratio of its mean watchlisted prices to each product's overall mean.
WITH v AS (
  SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist)
), r AS (SELECT * FROM v WHERE city_id IS NOT NULL AND value IS NOT NULL),
cp AS (SELECT city_id, product_id, avg(CAST(value AS DOUBLE)) AS city_mean FROM r GROUP BY city_id, product_id),
pm AS (SELECT product_id, avg(CAST(value AS DOUBLE)) AS product_mean FROM r GROUP BY product_id)
SELECT cp.city_id, count(*) AS products, round(avg(cp.city_mean / pm.product_mean), 4) AS price_level
FROM cp JOIN pm USING (product_id) WHERE pm.product_mean <> 0 GROUP BY cp.city_id
