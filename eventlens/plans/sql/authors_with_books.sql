SELECT a.id AS author_id, a.first_name, a.last_name, a.birth_year, a.birthplace,
       b.id AS book_id, b.title, b.pages, b.publication_year, b.publisher_id
FROM authors a JOIN books b ON a.id = b.author_id
