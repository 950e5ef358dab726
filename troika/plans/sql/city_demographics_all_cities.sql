-- ok_dem statistics for every mapped user-side city with users.
WITH u AS (
  SELECT city_id, count(user_id) AS user_cnt, sum(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS s, count(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS an,
         count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM demography WHERE city_id IS NOT NULL GROUP BY city_id
), p AS (SELECT DISTINCT ok_city_id, rs_city_id FROM city_map)
SELECT p.ok_city_id, p.rs_city_id, c.city AS city_name, u.user_cnt,
       CASE WHEN u.an > 0 THEN CAST(sign(u.s) * ((200 * abs(u.s) + u.an) // (2 * u.an)) AS DOUBLE) / 100 END AS age_avg,
       u.men_cnt, u.women_cnt,
       CAST((200 * u.men_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 AS men_share,
       CAST((200 * u.women_cnt + u.user_cnt) // (2 * u.user_cnt) AS DOUBLE) / 100 AS women_share
FROM p JOIN u ON p.ok_city_id = u.city_id
LEFT JOIN (SELECT DISTINCT city_id, city FROM cities) c ON c.city_id = p.rs_city_id
