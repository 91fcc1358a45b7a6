-- Distinct folded keys in both, only left and only right.
WITH l AS (SELECT DISTINCT lower(trim(emd5)) AS k FROM feed_people WHERE emd5 IS NOT NULL),
     r AS (SELECT DISTINCT lower(trim(emd5)) AS k FROM registry_people WHERE emd5 IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE k IN (SELECT k FROM r)) AS n_both,
       (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) AS n_left_only,
       (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) AS n_right_only
