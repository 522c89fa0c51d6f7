SELECT a.id AS author_id, b.id AS book_id, b.publication_year,
       min(CASE WHEN regexp_matches(b.publication_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(b.publication_year, ' 	
') AS INTEGER) END) OVER (PARTITION BY a.id) AS first_year
FROM authors a JOIN books b ON a.id = b.author_id
