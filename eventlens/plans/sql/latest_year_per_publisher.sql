SELECT publisher_id, max(CASE WHEN regexp_matches(publication_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(publication_year, ' 	
') AS INTEGER) END) AS latest_year FROM books GROUP BY publisher_id
