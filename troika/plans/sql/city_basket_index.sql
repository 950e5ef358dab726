-- Cost of one unit of every watchlisted product per city; the product's general mean stands in for missing prices.
WITH v AS (
  SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist)
), usual AS (
  SELECT product_id, CAST(CAST(sign(CAST(sum(value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(value) * 100 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price FROM v WHERE value IS NOT NULL GROUP BY product_id
), own AS (
  SELECT city_id, product_id, CAST(CAST(sign(CAST(sum(value) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(value) * 100 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price FROM v WHERE value IS NOT NULL AND city_id IS NOT NULL GROUP BY city_id, product_id
), grid AS (
  SELECT c.city_id, u.product_id, own.price AS own_price, coalesce(own.price, u.price) AS price
  FROM (SELECT DISTINCT city_id FROM own) c CROSS JOIN usual u
  LEFT JOIN own ON own.city_id = c.city_id AND own.product_id = u.product_id
), cost AS (
  SELECT city_id, count(own_price) AS priced_products, CAST(sum(price) AS DECIMAL(18,2)) AS basket_cost FROM grid GROUP BY city_id
)
SELECT CAST(rank() OVER (ORDER BY basket_cost DESC) AS INTEGER) AS rank, cost.city_id, n.city AS city_name, priced_products, basket_cost,
       CAST(basket_cost AS DOUBLE) / avg(CAST(basket_cost AS DOUBLE)) OVER () AS basket_index
FROM cost LEFT JOIN (SELECT DISTINCT city_id, city FROM cities) n ON n.city_id = cost.city_id
