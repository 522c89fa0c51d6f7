SELECT * FROM books WHERE CASE WHEN regexp_matches(publication_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(publication_year, ' 	
') AS INTEGER) END >= 1981
