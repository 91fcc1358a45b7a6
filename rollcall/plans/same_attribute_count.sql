-- Matched pairs with equal non-NULL job titles.
SELECT count(*) AS same_attribute_rows FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5 WHERE l.job = r.job
