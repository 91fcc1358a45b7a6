-- Full outer join of the two rosters on the key, right columns first.
SELECT r.emd5, r.name, r.job, r.company, l.emd5 AS left_emd5, l.name AS left_name, l.job AS left_job, l.company AS left_company
FROM feed_people l FULL OUTER JOIN registry_people r ON l.emd5 = r.emd5
