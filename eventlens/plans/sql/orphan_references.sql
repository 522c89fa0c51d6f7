SELECT 'books' AS table_name, id AS row_id, 'author_id' AS column_name, author_id AS missing_id
FROM books WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors)
UNION ALL
SELECT 'books', id, 'publisher_id', publisher_id FROM books WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT id FROM publishers)
UNION ALL
SELECT 'films', id, 'book_id', book_id FROM films WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books)
