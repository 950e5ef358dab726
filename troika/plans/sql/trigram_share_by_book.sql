-- Per book: trigram occurrences and the share belonging to trigrams seen more than 300 times overall.
WITH r AS (SELECT book, unnest(regexp_extract_all(lower(value), '[a-z]+')) AS run FROM book_lines),
g AS (SELECT book, substr(run, i, 3) AS ngram FROM (SELECT book, run, unnest(range(1, length(run) - 1)) AS i FROM r WHERE length(run) >= 3)),
f AS (SELECT ngram FROM g GROUP BY ngram HAVING count(*) > 300),
t AS (SELECT book, count(*) AS trigrams, count(*) FILTER (WHERE ngram IN (SELECT ngram FROM f)) AS frequent_trigrams FROM g GROUP BY book),
b AS (SELECT DISTINCT book FROM book_lines)
SELECT b.book, coalesce(t.trigrams, 0) AS trigrams, coalesce(t.frequent_trigrams, 0) AS frequent_trigrams,
       CASE WHEN t.trigrams > 0 THEN round(t.frequent_trigrams / t.trigrams, 4) END AS frequent_share
FROM b LEFT JOIN t USING (book)
