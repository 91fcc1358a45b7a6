-- Shared keys, shared keys with an equal-job pair and the per-key percentage.
WITH c AS (SELECT count(DISTINCT l.emd5) AS n_both,
                  count(DISTINCT CASE WHEN l.job = r.job THEN l.emd5 END) AS n_same_keys FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5)
SELECT n_both, n_same_keys,
       CASE WHEN n_both > 0 THEN (n_both - n_same_keys) / n_both * 100 END AS pct_different_keys
FROM c
