-- The twenty keys with the most records on each side, and their share of the side's records.
WITH l AS (SELECT 'left' AS side, emd5, count(*) AS rows, count(*) / (SELECT count(*) FROM feed_people) AS share
           FROM feed_people WHERE emd5 IS NOT NULL GROUP BY emd5 ORDER BY rows DESC, emd5 LIMIT 20),
     r AS (SELECT 'right' AS side, emd5, count(*) AS rows, count(*) / (SELECT count(*) FROM registry_people) AS share
           FROM registry_people WHERE emd5 IS NOT NULL GROUP BY emd5 ORDER BY rows DESC, emd5 LIMIT 20)
SELECT * FROM l UNION ALL SELECT * FROM r
