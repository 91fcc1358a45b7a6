-- Registry rows equal in everything but person_id and updated_at, in groups of two or more.
SELECT emd5, name, job, company, address, birthdate, sex, count(*) AS records
FROM registry_people
GROUP BY emd5, name, job, company, address, birthdate, sex
HAVING count(*) > 1
