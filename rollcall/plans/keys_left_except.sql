-- Distinct left keys of the full outer join without a right key.
SELECT DISTINCT l.emd5
FROM feed_people l FULL OUTER JOIN registry_people r ON l.emd5 = r.emd5
WHERE l.emd5 IS NOT NULL AND r.emd5 IS NULL
