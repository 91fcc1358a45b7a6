-- Per shared key, the matched pairs with equal job titles.
SELECT l.emd5, count(*) FILTER (WHERE l.job = r.job) AS same_job_pairs
FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5
GROUP BY l.emd5
