-- Distinct right keys of the full outer join without a left key.
SELECT DISTINCT r.emd5
FROM feed_people l FULL OUTER JOIN registry_people r ON l.emd5 = r.emd5
WHERE r.emd5 IS NOT NULL AND l.emd5 IS NULL
