SELECT f.id AS film_id, f.title AS film_title, f.director, f.minutes, f.release_year,
       b.id AS book_id, b.title AS book_title, b.author_id, b.pages, b.publication_year, b.publisher_id
FROM films f JOIN books b ON f.book_id = b.id
