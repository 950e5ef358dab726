-- One row of data-quality counts over all demography rows.
WITH f AS (
  SELECT d.*,
         birth_days IS NULL AS null_birth,
         coalesce(birth_days < -25567 OR birth_days >= 19417, false) AS odd_birth,
         gender IS NULL OR gender NOT IN (1, 2) AS unknown_gender,
         city_id IS NULL OR city_id NOT IN (SELECT ok_city_id FROM city_map WHERE ok_city_id IS NOT NULL) AS unmapped_city,
         country_id IS NULL OR country_id NOT IN (SELECT id FROM countries WHERE id IS NOT NULL) AS unknown_country
  FROM demography d
), dr AS (SELECT DISTINCT user_id, create_date, birth_days, gender, country_id, city_id, login_region FROM demography)
SELECT count(*) AS row_cnt,
       count(*) - (SELECT count(*) FROM dr) AS exact_repeats,
       (SELECT count(*) FROM (SELECT user_id FROM dr GROUP BY user_id HAVING count(*) >= 2)) AS repeated_ids,
       count(*) FILTER (WHERE null_birth) AS null_birth,
       count(*) FILTER (WHERE odd_birth) AS odd_birth,
       count(*) FILTER (WHERE unknown_gender) AS unknown_gender,
       count(*) FILTER (WHERE unmapped_city) AS unmapped_city,
       count(*) FILTER (WHERE unknown_country) AS unknown_country
FROM f
