-- Mean readable price per (city, product).
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices),
a AS (SELECT city_id, product_id, count(*) AS obs, CAST(sum(value) * 100 AS HUGEINT) AS c, count(value) AS n
      FROM v WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND value IS NOT NULL GROUP BY city_id, product_id)
SELECT city_id, product_id, obs, CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS mean_price FROM a
