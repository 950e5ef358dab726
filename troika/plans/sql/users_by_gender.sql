-- Rows per gender code.
SELECT gender, count(*) AS cnt FROM demography GROUP BY gender
