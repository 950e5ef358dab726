-- Rows per birth month with the birth instant wrapped to signed 32-bit seconds.
WITH s AS (SELECT CAST(birth_days AS BIGINT) * 86400 AS sec FROM demography),
w AS (SELECT ((sec + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS ws FROM s)
SELECT CAST(month(DATE '1970-01-01' + CAST(floor(ws / 86400.0) AS INTEGER)) AS INTEGER) AS month, count(*) AS cnt
FROM w GROUP BY 1
