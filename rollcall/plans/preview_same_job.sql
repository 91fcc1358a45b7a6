-- The first twenty same-job pairs in display order.
SELECT r.emd5, r.name, r.job, r.company, l.emd5 AS left_emd5, l.name AS left_name, l.job AS left_job, l.company AS left_company
FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5
WHERE l.job = r.job
ORDER BY r.emd5 NULLS FIRST, l.job NULLS FIRST, l.name NULLS FIRST, l.company NULLS FIRST, r.name NULLS FIRST, r.company NULLS FIRST
LIMIT 20
