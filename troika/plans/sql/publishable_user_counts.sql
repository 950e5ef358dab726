-- Groups of ten users and more; the others are counted again by ever fewer columns.
WITH p AS (
  SELECT * FROM demography QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_date DESC NULLS LAST, birth_days DESC NULLS LAST,
    gender DESC NULLS LAST, country_id DESC NULLS LAST, city_id DESC NULLS LAST, login_region DESC NULLS LAST) = 1
), u AS (
  SELECT city_id, 10 * CAST(floor(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER) / 10.0) AS INTEGER) AS age_band, gender FROM p
), one AS (SELECT city_id, age_band, gender, count(*) AS users FROM u GROUP BY ALL),
two AS (SELECT city_id, age_band, sum(users) AS users FROM one WHERE users < 10 GROUP BY ALL),
three AS (SELECT city_id, sum(users) AS users FROM two WHERE users < 10 GROUP BY ALL),
four AS (SELECT sum(users) AS users FROM three WHERE users < 10)
SELECT 1 AS level, city_id, age_band, gender, users FROM one WHERE users >= 10
UNION ALL SELECT 2, city_id, age_band, NULL, CAST(users AS BIGINT) FROM two WHERE users >= 10
UNION ALL SELECT 3, city_id, NULL, NULL, CAST(users AS BIGINT) FROM three WHERE users >= 10
UNION ALL SELECT 4, NULL, NULL, NULL, CAST(users AS BIGINT) FROM four WHERE users >= 10
