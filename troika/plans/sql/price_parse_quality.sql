-- Per city: parsed, missing and rejected price texts.
WITH f AS (
  SELECT city_id, (CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END) IS NOT NULL AS ok,
         price IS NULL OR trim(price, ' ' || chr(9) || chr(10) || chr(13)) = '' AS missing FROM prices
)
SELECT city_id, count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT ok AND NOT missing) AS rejected
FROM f GROUP BY city_id
