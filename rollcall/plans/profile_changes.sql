-- The entries of each state's shared people, counted and compared.
WITH s AS (SELECT 'before' AS state, 'left' AS side, emd5, job, company FROM feed_people_before
           UNION ALL SELECT 'before', 'right', emd5, job, company FROM registry_people_before
           UNION ALL SELECT 'after', 'left', emd5, job, company FROM feed_people
           UNION ALL SELECT 'after', 'right', emd5, job, company FROM registry_people),
     k AS (SELECT state, emd5 FROM s WHERE emd5 IS NOT NULL GROUP BY state, emd5 HAVING count(DISTINCT side) = 2),
     e AS (SELECT s.emd5, side, CAST(json_object(job, company) AS VARCHAR) AS entry,
                  count(*) FILTER (WHERE s.state = 'before') AS n_before, count(*) FILTER (WHERE s.state = 'after') AS n_after
           FROM s JOIN k ON s.state = k.state AND s.emd5 = k.emd5 WHERE job IS NOT NULL AND company IS NOT NULL GROUP BY ALL)
SELECT emd5, side, entry, n_before, n_after FROM e WHERE n_before <> n_after
