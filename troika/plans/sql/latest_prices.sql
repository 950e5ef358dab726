-- Price of the greatest day, then observation number, then value of each product in each city.
WITH v AS (
  SELECT city_id, product_id, price_day, obs_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM dated_prices
)
SELECT city_id, product_id, price_day, value AS price FROM v
WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price_day IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, product_id ORDER BY price_day DESC, obs_id DESC, value DESC) = 1
