SELECT a.id AS author_id, CAST(count(DISTINCT b.id) AS BIGINT) AS books_adapted, CAST(count(*) AS BIGINT) AS films
FROM films f JOIN books b ON f.book_id = b.id JOIN authors a ON b.author_id = a.id GROUP BY a.id
