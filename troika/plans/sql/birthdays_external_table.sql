-- Birthday histogram as the SQL over the external table returns it.
SELECT CAST(month(DATE '1970-01-01' + birth_days) AS INTEGER) AS month, count(*) AS cnt
FROM demography GROUP BY 1
