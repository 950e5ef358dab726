-- Cheapest and dearest watchlisted price per price-side city.
WITH v AS (SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices WHERE product_id IN (SELECT product_id FROM watchlist))
SELECT city_id, count(*) AS price_rows, min(value) AS min_price, max(value) AS max_price
FROM v WHERE city_id IS NOT NULL AND value IS NOT NULL GROUP BY city_id
