-- Feed records equal in every field, in groups of two or more.
SELECT address, birthdate, company, emd5, id, job, name, sex, count(*) AS records
FROM feed_people
GROUP BY address, birthdate, company, emd5, id, job, name, sex
HAVING count(*) > 1
