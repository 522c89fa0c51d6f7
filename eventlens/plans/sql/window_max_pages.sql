SELECT id, publisher_id, pages, max(pages) OVER (PARTITION BY publisher_id) AS max_pages FROM books
