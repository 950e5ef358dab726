-- Streamed: Occurrences of every word over all lines.
WITH w AS (SELECT book, unnest(string_split(regexp_replace(lower(value), '[^a-z ]', '', 'g'), ' ')) AS word FROM book_lines) SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word
