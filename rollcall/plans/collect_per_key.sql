-- Sorted entry lists per side, one per record, and row counts, for the shared keys.
WITH e AS (SELECT 'l' AS side, emd5, CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END AS entry FROM feed_people
           UNION ALL
           SELECT 'r', emd5, CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END FROM registry_people),
     g AS (SELECT side, emd5, coalesce(list(entry ORDER BY entry) FILTER (WHERE entry IS NOT NULL), []) AS entries, count(*) AS n
           FROM e WHERE emd5 IS NOT NULL GROUP BY side, emd5)
SELECT l.emd5, l.entries AS left_entries, r.entries AS right_entries, l.n AS left_rows, r.n AS right_rows
FROM g l JOIN g r ON l.emd5 = r.emd5 AND l.side = 'l' AND r.side = 'r'
