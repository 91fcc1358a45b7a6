-- One-sided keys whose lower-cased, trimmed form matches a key of the other side.
WITH lk AS (SELECT DISTINCT emd5 FROM feed_people WHERE emd5 IS NOT NULL),
     rk AS (SELECT DISTINCT emd5 FROM registry_people WHERE emd5 IS NOT NULL),
     lo AS (SELECT emd5 FROM lk WHERE emd5 NOT IN (SELECT emd5 FROM rk)),
     ro AS (SELECT emd5 FROM rk WHERE emd5 NOT IN (SELECT emd5 FROM lk))
SELECT 'left' AS side, lo.emd5, lower(trim(lo.emd5)) AS folded,
       (SELECT count(*) FROM rk WHERE lower(trim(rk.emd5)) = lower(trim(lo.emd5))) AS other_side_keys
FROM lo WHERE EXISTS (SELECT 1 FROM rk WHERE lower(trim(rk.emd5)) = lower(trim(lo.emd5)))
UNION ALL
SELECT 'right', ro.emd5, lower(trim(ro.emd5)),
       (SELECT count(*) FROM lk WHERE lower(trim(lk.emd5)) = lower(trim(ro.emd5)))
FROM ro WHERE EXISTS (SELECT 1 FROM lk WHERE lower(trim(lk.emd5)) = lower(trim(ro.emd5)))
