-- The ten words of each book with the greatest count x ln(books / books with the word).
WITH w AS (
  SELECT book, word, count(*) AS cnt
  FROM (SELECT book, unnest(string_split(regexp_replace(lower(value), '[^a-z ]', '', 'g'), ' ')) AS word FROM book_lines)
  WHERE word <> '' GROUP BY book, word
), d AS (SELECT word, count(*) AS books FROM w GROUP BY word),
s AS (
  SELECT w.book, w.word, w.cnt, d.books, round(w.cnt * ln((SELECT count(DISTINCT book) FROM w) / d.books), 6) AS weight
  FROM w JOIN d USING (word)
)
SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY weight DESC, word) AS INTEGER) AS rank, word, cnt, books, weight
FROM s WHERE weight > 0 QUALIFY rank <= 10
