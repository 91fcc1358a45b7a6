-- Distinct keys in both, only left and only right, counted over the full outer join.
SELECT count(DISTINCT CASE WHEN l.emd5 IS NOT NULL AND r.emd5 IS NOT NULL THEN l.emd5 END) AS n_both,
       count(DISTINCT CASE WHEN l.emd5 IS NOT NULL AND r.emd5 IS NULL THEN l.emd5 END) AS n_left_only,
       count(DISTINCT CASE WHEN l.emd5 IS NULL AND r.emd5 IS NOT NULL THEN r.emd5 END) AS n_right_only
FROM feed_people l FULL OUTER JOIN registry_people r ON l.emd5 = r.emd5
