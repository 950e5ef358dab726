-- Age histogram of all user rows.
SELECT CAST(floor((19417 - CAST(birth_days AS BIGINT)) / 365.25) AS INTEGER) AS age, count(*) AS cnt FROM demography GROUP BY 1
