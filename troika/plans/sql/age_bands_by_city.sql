-- User rows per user-side city and five-year age band.
SELECT city_id, CAST(floor(CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER) / 5) * 5 AS INTEGER) AS age_band, count(*) AS users
FROM demography WHERE city_id IS NOT NULL GROUP BY 1, 2
