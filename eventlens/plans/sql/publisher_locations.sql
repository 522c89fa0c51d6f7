SELECT id, city FROM publishers
