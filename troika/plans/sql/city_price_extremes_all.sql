-- Every (cheapest, dearest) watchlisted product pair per price-side city, with the gap.
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices WHERE product_id IN (SELECT product_id FROM watchlist)), r AS (SELECT * FROM v WHERE city_id IS NOT NULL AND value IS NOT NULL),
e AS (SELECT city_id, min(value) AS mn, max(value) AS mx FROM r GROUP BY city_id),
lo AS (SELECT DISTINCT r.city_id, r.product_id FROM r JOIN e ON r.city_id = e.city_id AND r.value = e.mn),
hi AS (SELECT DISTINCT r.city_id, r.product_id FROM r JOIN e ON r.city_id = e.city_id AND r.value = e.mx)
SELECT lo.city_id, lo.product_id AS cheapest_product_id, hi.product_id AS most_expensive_product_id,
       CAST(e.mx - e.mn AS DECIMAL(18,2)) AS price_difference
FROM lo JOIN hi ON lo.city_id = hi.city_id JOIN e ON e.city_id = lo.city_id
