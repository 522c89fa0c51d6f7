SELECT id, CASE WHEN y < 1990 THEN 'Vecchio' WHEN y > 2000 THEN 'Nuovo' WHEN y IS NOT NULL THEN 'Recente' END AS era FROM (SELECT id, CASE WHEN regexp_matches(publication_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(publication_year, ' 	
') AS INTEGER) END AS y FROM books)
