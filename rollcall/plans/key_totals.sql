-- Distinct non-NULL keys of each side and of either.
SELECT (SELECT count(DISTINCT emd5) FROM feed_people) AS left_keys,
       (SELECT count(DISTINCT emd5) FROM registry_people) AS right_keys,
       (SELECT count(DISTINCT emd5) FROM (SELECT emd5 FROM feed_people UNION ALL SELECT emd5 FROM registry_people)) AS either_keys
