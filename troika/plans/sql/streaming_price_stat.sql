-- Streamed: Min, max and exact cent-rounded mean price of each watchlisted product with price rows.
WITH v AS (
  SELECT product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist)
), a AS (
  SELECT product_id, min(value) AS mn, max(value) AS mx,
         CAST(sum(value) * 100 AS HUGEINT) AS c, count(value) AS n
  FROM v GROUP BY product_id
)
SELECT product_id, mn AS min_price, mx AS max_price,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS price_avg
FROM a
