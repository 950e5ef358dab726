-- Report ok_dem: users of cities with above-average prices, per selected city pair, named.
WITH v AS (
  SELECT city_id, product_id, CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace(trim(price, ' ' || chr(9) || chr(10) || chr(13)), ',', '.') AS DECIMAL(18,2)) END AS value FROM prices
  WHERE product_id IN (SELECT product_id FROM watchlist)
), a AS (
  SELECT product_id, CAST(sum(value) * 100 AS HUGEINT) AS c, count(value) AS n FROM v GROUP BY product_id
), m AS (
  SELECT product_id, CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS price_avg FROM a
), cnt AS (
  SELECT v.city_id, count(*) AS product_cnt FROM v JOIN m USING (product_id)
  WHERE v.city_id IS NOT NULL AND v.value > m.price_avg GROUP BY v.city_id
), sel AS (
  SELECT DISTINCT p.ok_city_id, p.rs_city_id FROM city_map p JOIN cnt ON p.rs_city_id = cnt.city_id
), u AS (
  SELECT city_id, count(user_id) AS user_cnt, sum(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS s, count(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS an,
         count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM demography WHERE city_id IS NOT NULL GROUP BY city_id
), k AS (
  SELECT sel.ok_city_id, sel.rs_city_id, u.user_cnt, CASE WHEN u.an > 0 THEN CAST(sign(u.s) * ((200 * abs(u.s) + u.an) // (2 * u.an)) AS DOUBLE) / 100 END AS age_avg, u.men_cnt, u.women_cnt,
         CASE WHEN u.user_cnt > 0 THEN CAST((200 * u.men_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 END AS men_share,
         CASE WHEN u.user_cnt > 0 THEN CAST((200 * u.women_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 END AS women_share
  FROM sel JOIN u ON sel.ok_city_id = u.city_id
)
SELECT c.city AS city_name, k.user_cnt, k.age_avg, k.men_cnt, k.women_cnt, k.men_share, k.women_share
FROM k JOIN (SELECT DISTINCT city_id, city FROM cities) c ON k.rs_city_id = c.city_id
