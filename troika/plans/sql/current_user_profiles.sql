-- The latest row of every user.
WITH p AS (
  SELECT * FROM demography QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_date DESC NULLS LAST, birth_days DESC NULLS LAST,
    gender DESC NULLS LAST, country_id DESC NULLS LAST, city_id DESC NULLS LAST, login_region DESC NULLS LAST) = 1
)
SELECT user_id, create_date, birth_days, gender, country_id, city_id, login_region FROM p
