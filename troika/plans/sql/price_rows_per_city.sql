-- All price rows and readable ones per city.
SELECT city_id, count(*) AS price_rows, count(CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END) AS valued_rows FROM prices GROUP BY city_id
