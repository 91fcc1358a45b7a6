-- Each feed record with its {job: company} entry.
SELECT emd5, job, company,
       CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END AS entry
FROM feed_people
