SELECT * FROM authors WHERE contains(birth_year, '1970')
