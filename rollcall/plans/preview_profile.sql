-- The twenty smallest shared keys of the pairs profile.
WITH m AS (SELECT l.emd5,
                  CASE WHEN l.job IS NOT NULL AND l.company IS NOT NULL THEN CAST(json_object(l.job, l.company) AS VARCHAR) END AS le,
                  CASE WHEN r.job IS NOT NULL AND r.company IS NOT NULL THEN CAST(json_object(r.job, r.company) AS VARCHAR) END AS re
           FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5)
SELECT emd5,
       '[' || coalesce(string_agg(le, ',' ORDER BY le), '') || ']' AS left_json,
       '[' || coalesce(string_agg(re, ',' ORDER BY re), '') || ']' AS right_json
FROM m GROUP BY emd5 ORDER BY emd5 LIMIT 20
