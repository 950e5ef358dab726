-- Letter trigrams seen more than 300 times.
WITH r AS (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS run FROM book_lines),
g AS (SELECT substr(run, i, 3) AS ngram FROM (SELECT run, unnest(range(1, length(run) - 1)) AS i FROM r WHERE length(run) >= 3)) SELECT ngram, count(*) AS cnt FROM g GROUP BY ngram HAVING count(*) > 300
