-- The three latest-born user rows.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY birth_days DESC, user_id, create_date, gender NULLS FIRST,
         country_id NULLS FIRST, city_id NULLS FIRST, login_region NULLS FIRST) AS INTEGER) AS rank,
         user_id, create_date, birth_days, gender, country_id, city_id, login_region
  FROM demography WHERE birth_days IS NOT NULL
) WHERE rank <= 3
