-- Shared keys without an equal-job pair, with the key's rows per side.
WITH k AS (SELECT l.emd5 FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5 GROUP BY l.emd5 HAVING count(*) FILTER (WHERE l.job = r.job) = 0)
SELECT k.emd5,
       (SELECT count(*) FROM feed_people f WHERE f.emd5 = k.emd5) AS left_rows,
       (SELECT count(*) FROM registry_people g WHERE g.emd5 = k.emd5) AS right_rows
FROM k
