-- The staff dataset as it reads back from folders by department.
SELECT * REPLACE (nullif(department, '') AS department) FROM staff_loaded
