SELECT 'authors' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM authors
UNION ALL SELECT 'publishers', CAST(count(*) AS BIGINT) FROM publishers
UNION ALL SELECT 'books', CAST(count(*) AS BIGINT) FROM books
UNION ALL SELECT 'films', CAST(count(*) AS BIGINT) FROM films
