-- Distinct people over the plain join of the rosters, for each pair of titles and for each feed title.
WITH p AS (SELECT l.emd5, l.job AS left_job, r.job AS right_job FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5 WHERE l.job IS NOT NULL AND r.job IS NOT NULL),
     b AS (SELECT left_job, count(DISTINCT emd5) AS n FROM p GROUP BY left_job)
SELECT p.left_job, p.right_job, count(DISTINCT emd5) AS n_people, count(DISTINCT emd5) / any_value(b.n) AS share
FROM p JOIN b ON p.left_job = b.left_job GROUP BY p.left_job, p.right_job
