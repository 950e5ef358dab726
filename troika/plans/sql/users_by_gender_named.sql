-- Rows per labelled gender.
SELECT l.gender_label, count(*) AS cnt
FROM demography d JOIN (VALUES (1, 'male'), (2, 'female')) l(code, gender_label) ON d.gender = l.code
GROUP BY l.gender_label
