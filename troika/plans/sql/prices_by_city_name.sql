-- Watchlisted price rows and their mean per listed city.
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices WHERE product_id IN (SELECT product_id FROM watchlist)), a AS (
  SELECT c.city_id, c.city AS city_name, count(*) AS price_rows, CAST(sum(v.value) * 100 AS HUGEINT) AS s, count(v.value) AS n
  FROM v JOIN (SELECT DISTINCT city_id, city FROM cities) c ON v.city_id = c.city_id GROUP BY c.city_id, c.city
)
SELECT city_id, city_name, price_rows, CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS price_avg FROM a
