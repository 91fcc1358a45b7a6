-- Entries gathered per side, one per record, for the shared keys.
WITH l AS (SELECT emd5, string_agg(CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END, ','
                                   ORDER BY CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END) AS t
           FROM feed_people WHERE emd5 IS NOT NULL GROUP BY emd5),
     r AS (SELECT emd5, string_agg(CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END, ','
                                   ORDER BY CASE WHEN job IS NOT NULL AND company IS NOT NULL THEN CAST(json_object(job, company) AS VARCHAR) END) AS t
           FROM registry_people WHERE emd5 IS NOT NULL GROUP BY emd5)
SELECT l.emd5, '[' || coalesce(l.t, '') || ']' AS left_json, '[' || coalesce(r.t, '') || ']' AS right_json
FROM l JOIN r ON l.emd5 = r.emd5
