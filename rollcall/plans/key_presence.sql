-- Records per side for every non-NULL key of either roster.
WITH l AS (SELECT emd5, count(*) AS n FROM feed_people WHERE emd5 IS NOT NULL GROUP BY emd5),
     r AS (SELECT emd5, count(*) AS n FROM registry_people WHERE emd5 IS NOT NULL GROUP BY emd5)
SELECT coalesce(l.emd5, r.emd5) AS emd5, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows
FROM l FULL OUTER JOIN r ON l.emd5 = r.emd5
