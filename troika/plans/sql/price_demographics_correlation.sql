-- Correlation of each product's city prices with the users' mean age and women's share.
WITH v AS (
  SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist)
), own AS (
  SELECT city_id, product_id, CAST(CAST(CAST(sign(CAST(sum(value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(value) * 100 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS DOUBLE) AS price FROM v WHERE value IS NOT NULL AND city_id IS NOT NULL GROUP BY city_id, product_id
), people AS (
  SELECT m.rs_city_id AS city_id, avg(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS age, count(*) FILTER (WHERE gender = 2) / count(*) AS women
  FROM demography d JOIN (SELECT DISTINCT ok_city_id, rs_city_id FROM city_map) m ON m.ok_city_id = d.city_id
  GROUP BY m.rs_city_id HAVING count(birth_days) > 0
)
SELECT product_id, count(*) AS cities,
       CASE WHEN min(age) < max(age) AND min(price) < max(price) THEN corr(price, age) END AS age_corr,
       CASE WHEN min(women) < max(women) AND min(price) < max(price) THEN corr(price, women) END AS women_corr
FROM own JOIN people USING (city_id) GROUP BY product_id HAVING count(*) >= 3
