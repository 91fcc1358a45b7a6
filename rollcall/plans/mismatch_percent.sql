-- Shared keys, same-job pair rows and the headline percentage.
WITH c AS (SELECT count(DISTINCT l.emd5) AS n_both, count(*) FILTER (WHERE l.job = r.job) AS same_attribute_rows FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5)
SELECT n_both, same_attribute_rows,
       CASE WHEN n_both > 0 THEN (n_both - same_attribute_rows) / n_both * 100 END AS pct_different
FROM c
