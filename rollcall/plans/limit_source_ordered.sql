-- The registry rows with the 1000 smallest row ids.
SELECT * FROM registry_people ORDER BY person_id LIMIT 1000
