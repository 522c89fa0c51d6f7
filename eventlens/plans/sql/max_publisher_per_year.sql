SELECT publication_year, max(publisher_id) AS max_publisher_id FROM books GROUP BY publication_year
