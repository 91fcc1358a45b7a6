-- Records of the two loads side by side: one version where they are equal, else one for each.
WITH a AS (SELECT person_id, emd5, name, job, company FROM registry_people_before),
     b AS (SELECT person_id, emd5, name, job, company FROM registry_people),
     u AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT *, 1 AS first_load, NULL AS last_load FROM u
UNION ALL SELECT *, 1, 1 FROM (SELECT * FROM a EXCEPT SELECT * FROM u)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM b EXCEPT SELECT * FROM u)
