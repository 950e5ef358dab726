-- product_stat for the extreme cities of the as-coded ok_dem.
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
         count(*) FILTER (WHERE gender = 2) AS men_cnt, count(*) FILTER (WHERE gender = 1) AS women_cnt
  FROM demography WHERE city_id IS NOT NULL GROUP BY city_id
), k AS (
  SELECT sel.ok_city_id, sel.rs_city_id, u.user_cnt, CASE WHEN u.an > 0 THEN CAST(floor(u.s / u.an) AS BIGINT) END AS age_avg, u.men_cnt, u.women_cnt,
         CASE WHEN u.user_cnt > 0 THEN CAST((200 * u.men_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 END AS men_share,
         CASE WHEN u.user_cnt > 0 THEN CAST((200 * u.women_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 END AS women_share
  FROM sel JOIN u ON sel.ok_city_id = u.city_id
), x AS (
  SELECT * FROM k WHERE age_avg = (SELECT max(age_avg) FROM k) OR age_avg = (SELECT min(age_avg) FROM k)
     OR men_share = (SELECT max(men_share) FROM k) OR women_share = (SELECT max(women_share) FROM k)
), r AS (
  SELECT city_id, product_id, value FROM v
  WHERE value IS NOT NULL AND city_id IN (SELECT rs_city_id FROM x)
), e AS (
  SELECT city_id, min(value) AS mn, max(value) AS mx FROM r GROUP BY city_id
), names AS (SELECT DISTINCT product_id, product FROM products),
lo AS (SELECT DISTINCT r.city_id, n.product AS cheapest_product_name, e.mn, e.mx
       FROM r JOIN e ON r.city_id = e.city_id AND r.value = e.mn JOIN names n ON n.product_id = r.product_id),
hi AS (SELECT DISTINCT r.city_id, n.product AS most_expensive_product_name
       FROM r JOIN e ON r.city_id = e.city_id AND r.value = e.mx JOIN names n ON n.product_id = r.product_id)
SELECT c.city AS city_name, lo.cheapest_product_name, hi.most_expensive_product_name,
       CAST(lo.mx - lo.mn AS DECIMAL(18,2)) AS price_difference
FROM lo JOIN hi ON lo.city_id = hi.city_id
JOIN (SELECT DISTINCT city_id, city FROM cities) c ON c.city_id = lo.city_id
