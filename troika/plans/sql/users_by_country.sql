-- Rows per listed country.
SELECT c.id AS country_id, c.name AS country_name, count(*) AS user_cnt
FROM demography d JOIN countries c ON d.country_id = c.id GROUP BY c.id, c.name
