SELECT publisher_id, list({'id': id, 'title': title, 'author_id': author_id, 'pages': pages, 'publication_year': publication_year} ORDER BY id) AS books
FROM books GROUP BY publisher_id
