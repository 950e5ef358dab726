-- Demography with exact repeated rows removed.
SELECT DISTINCT user_id, create_date, birth_days, gender, country_id, city_id, login_region FROM demography
