-- Per compared attribute, values lower-cased and trimmed: shared keys, equal pairs, keys with an equal pair, both percentages.
WITH m AS (SELECT l.emd5, l.name AS ln, r.name AS rn, l.job AS lj, r.job AS rj, l.company AS lc, r.company AS rc FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5),
     a AS (SELECT 'name' AS attribute, emd5, lower(trim(ln)) = lower(trim(rn)) AS eq FROM m
           UNION ALL SELECT 'job', emd5, lower(trim(lj)) = lower(trim(rj)) FROM m
           UNION ALL SELECT 'company', emd5, lower(trim(lc)) = lower(trim(rc)) FROM m),
     c AS (SELECT attribute, count(DISTINCT emd5) AS n_both, count(*) FILTER (WHERE eq) AS same_rows,
                  count(DISTINCT CASE WHEN eq THEN emd5 END) AS same_keys
           FROM a GROUP BY attribute)
SELECT attribute, n_both, same_rows, same_keys,
       CASE WHEN n_both > 0 THEN (n_both - same_rows) / n_both * 100 END AS pct_different,
       CASE WHEN n_both > 0 THEN (n_both - same_keys) / n_both * 100 END AS pct_different_keys
FROM c
