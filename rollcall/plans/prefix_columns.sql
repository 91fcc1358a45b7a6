-- The feed roster with prefixed column names.
SELECT address AS left_address, birthdate AS left_birthdate, company AS left_company, emd5 AS left_emd5,
       id AS left_id, job AS left_job, name AS left_name, sex AS left_sex
FROM feed_people
