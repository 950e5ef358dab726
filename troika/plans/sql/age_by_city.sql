-- User count and rounded mean age per user-side city.
WITH u AS (SELECT city_id, count(user_id) AS user_cnt, sum(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS s, count(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER)) AS n
           FROM demography WHERE city_id IS NOT NULL GROUP BY city_id)
SELECT city_id, user_cnt, CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS age_avg FROM u
