-- Metrics from the plain join, over the plain join.
WITH m AS (SELECT l.emd5, l.job AS lj, r.job AS rj FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5),
     c AS (SELECT (SELECT count(DISTINCT emd5) FROM m) AS n_both,
                  (SELECT count(DISTINCT emd5) FROM feed_people WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_left_only,
                  (SELECT count(DISTINCT emd5) FROM registry_people WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_right_only,
                  (SELECT count(*) FROM m WHERE lj = rj) AS same_attribute_rows,
                  (SELECT count(*) FROM feed_people WHERE emd5 IS NULL)
                    + (SELECT count(*) FROM registry_people WHERE emd5 IS NULL) AS null_key_rows,
                  (SELECT count(DISTINCT emd5) FROM m WHERE lj = rj) AS n_same_keys)
SELECT n_both, n_left_only, n_right_only, same_attribute_rows, null_key_rows,
       CASE WHEN n_both > 0 THEN (n_both - same_attribute_rows) / n_both * 100 END AS pct_different,
       CASE WHEN n_both > 0 THEN (n_both - n_same_keys) / n_both * 100 END AS pct_different_keys
FROM c
