-- Word occurrences within each book.
WITH w AS (SELECT book, unnest(string_split(regexp_replace(lower(value), '[^a-z ]', '', 'g'), ' ')) AS word FROM book_lines) SELECT book, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY book, word
