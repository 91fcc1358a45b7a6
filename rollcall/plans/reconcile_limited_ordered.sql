-- Metrics on the first 1000 rows of each roster in a fixed order.
WITH fl AS (SELECT * FROM feed_people
             ORDER BY address NULLS FIRST, birthdate NULLS FIRST, company NULLS FIRST, emd5 NULLS FIRST,
                      id NULLS FIRST, job NULLS FIRST, name NULLS FIRST, sex NULLS FIRST LIMIT 1000),
     rl AS (SELECT * FROM registry_people ORDER BY person_id LIMIT 1000),
     m AS (SELECT l.emd5, l.job AS lj, r.job AS rj FROM fl l JOIN rl r ON l.emd5 = r.emd5),
     c AS (SELECT (SELECT count(DISTINCT emd5) FROM m) AS n_both,
                  (SELECT count(DISTINCT emd5) FROM fl WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_left_only,
                  (SELECT count(DISTINCT emd5) FROM rl WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_right_only,
                  (SELECT count(*) FROM m WHERE lj = rj) AS same_attribute_rows,
                  (SELECT count(*) FROM fl WHERE emd5 IS NULL)
                    + (SELECT count(*) FROM rl WHERE emd5 IS NULL) AS null_key_rows,
                  (SELECT count(DISTINCT emd5) FROM m WHERE lj = rj) AS n_same_keys)
SELECT n_both, n_left_only, n_right_only, same_attribute_rows, null_key_rows,
       CASE WHEN n_both > 0 THEN (n_both - same_attribute_rows) / n_both * 100 END AS pct_different,
       CASE WHEN n_both > 0 THEN (n_both - n_same_keys) / n_both * 100 END AS pct_different_keys
FROM c
