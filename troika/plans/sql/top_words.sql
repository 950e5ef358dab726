-- The ten most frequent words.
WITH w AS (SELECT book, unnest(string_split(regexp_replace(lower(value), '[^a-z ]', '', 'g'), ' ')) AS word FROM book_lines), c AS (SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c) WHERE rank <= 10
