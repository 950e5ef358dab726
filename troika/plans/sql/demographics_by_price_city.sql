-- User count, mean age and gender split per price-side city.
WITH d AS (
  SELECT p.rs_city_id, d.user_id, d.gender, CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER) AS age
  FROM demography d JOIN (SELECT DISTINCT ok_city_id, rs_city_id FROM city_map) p ON d.city_id = p.ok_city_id
), u AS (
  SELECT rs_city_id, count(user_id) AS user_cnt, sum(age) AS s, count(age) AS an,
         count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM d GROUP BY rs_city_id
)
SELECT u.rs_city_id, c.city AS city_name, u.user_cnt,
       CASE WHEN u.an > 0 THEN CAST(sign(u.s) * ((200 * abs(u.s) + u.an) // (2 * u.an)) AS DOUBLE) / 100 END AS age_avg,
       u.men_cnt, u.women_cnt
FROM u LEFT JOIN (SELECT DISTINCT city_id, city FROM cities) c ON c.city_id = u.rs_city_id
