-- The three latest-born user rows of each user-side city.
SELECT * FROM (
  SELECT city_id, CAST(row_number() OVER (PARTITION BY city_id ORDER BY birth_days DESC, user_id, create_date,
         gender NULLS FIRST, country_id NULLS FIRST, login_region NULLS FIRST) AS INTEGER) AS rank,
         user_id, birth_days, create_date
  FROM demography WHERE birth_days IS NOT NULL AND city_id IS NOT NULL
) WHERE rank <= 3
