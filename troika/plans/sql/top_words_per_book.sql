-- The ten most frequent words of each book.
WITH w AS (SELECT book, unnest(string_split(regexp_replace(lower(value), '[^a-z ]', '', 'g'), ' ')) AS word FROM book_lines), c AS (SELECT book, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY book, word)
SELECT * FROM (SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c) WHERE rank <= 10
