-- The ten price-side cities with the widest watchlisted price gap.
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices WHERE product_id IN (SELECT product_id FROM watchlist)), g AS (
  SELECT city_id, CAST(max(value) - min(value) AS DECIMAL(18,2)) AS price_difference
  FROM v WHERE city_id IS NOT NULL AND value IS NOT NULL GROUP BY city_id
), t AS (
  SELECT CAST(row_number() OVER (ORDER BY price_difference DESC, city_id) AS INTEGER) AS rank, city_id, price_difference FROM g
)
SELECT t.rank, t.city_id, c.city AS city_name, t.price_difference
FROM t LEFT JOIN (SELECT DISTINCT city_id, city FROM cities) c USING (city_id) WHERE t.rank <= 10
