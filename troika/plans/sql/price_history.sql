-- Periods of one price: from its first day to the day before the next price begins.
WITH v AS (
  SELECT city_id, product_id, price_day, obs_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM dated_prices
), d AS (
  SELECT city_id, product_id, price_day, value FROM v
  WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price_day IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, product_id, price_day ORDER BY obs_id DESC, value DESC) = 1
), starts AS (
  SELECT * FROM d QUALIFY coalesce(value <> lag(value) OVER (PARTITION BY city_id, product_id ORDER BY price_day), true)
)
SELECT city_id, product_id, price_day AS from_day,
       lead(price_day) OVER (PARTITION BY city_id, product_id ORDER BY price_day) - 1 AS to_day, value AS price
FROM starts
