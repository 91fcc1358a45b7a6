-- The whole profile of the roster before and after the later crawl, compared.
WITH
     ag AS (SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     ae AS (SELECT url, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM ag WHERE rn = 1),
     a AS (SELECT url, json_extract_string(body, '$.rows[' || p || '].address') AS left_address, json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate, json_extract_string(body, '$.rows[' || p || '].company') AS left_company, json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5, json_extract_string(body, '$.rows[' || p || '].id') AS left_id, json_extract_string(body, '$.rows[' || p || '].job') AS left_job, json_extract_string(body, '$.rows[' || p || '].name') AS left_name, json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex FROM ae),
     bg AS (SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_recrawl WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     be AS (SELECT url, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM bg WHERE rn = 1),
     b AS (SELECT url, json_extract_string(body, '$.rows[' || p || '].address') AS left_address, json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate, json_extract_string(body, '$.rows[' || p || '].company') AS left_company, json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5, json_extract_string(body, '$.rows[' || p || '].id') AS left_id, json_extract_string(body, '$.rows[' || p || '].job') AS left_job, json_extract_string(body, '$.rows[' || p || '].name') AS left_name, json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex FROM be),
     later AS (SELECT * FROM a WHERE url NOT IN (SELECT url FROM bg) UNION ALL SELECT * FROM b),
     am AS (SELECT l.left_emd5 AS emd5,
                   CASE WHEN l.left_job IS NOT NULL AND l.left_company IS NOT NULL THEN CAST(json_object(l.left_job, l.left_company) AS VARCHAR) END AS le,
                   CASE WHEN r.job IS NOT NULL AND r.company IS NOT NULL THEN CAST(json_object(r.job, r.company) AS VARCHAR) END AS re
            FROM a l JOIN registry_people r ON l.left_emd5 = r.emd5),
     ap AS (SELECT emd5, '[' || coalesce(string_agg(le, ',' ORDER BY le), '') || ']' AS left_json,
                    '[' || coalesce(string_agg(re, ',' ORDER BY re), '') || ']' AS right_json FROM am GROUP BY emd5),
     bm AS (SELECT l.left_emd5 AS emd5,
                   CASE WHEN l.left_job IS NOT NULL AND l.left_company IS NOT NULL THEN CAST(json_object(l.left_job, l.left_company) AS VARCHAR) END AS le,
                   CASE WHEN r.job IS NOT NULL AND r.company IS NOT NULL THEN CAST(json_object(r.job, r.company) AS VARCHAR) END AS re
            FROM later l JOIN registry_people r ON l.left_emd5 = r.emd5),
     bp AS (SELECT emd5, '[' || coalesce(string_agg(le, ',' ORDER BY le), '') || ']' AS left_json,
                    '[' || coalesce(string_agg(re, ',' ORDER BY re), '') || ']' AS right_json FROM bm GROUP BY emd5)
SELECT coalesce(ap.emd5, bp.emd5) AS emd5, CASE WHEN ap.emd5 IS NULL THEN 'insert' WHEN bp.emd5 IS NULL THEN 'delete' ELSE 'update' END AS change,
       bp.left_json, bp.right_json
FROM ap FULL JOIN bp ON ap.emd5 = bp.emd5
WHERE ap.left_json IS DISTINCT FROM bp.left_json OR ap.right_json IS DISTINCT FROM bp.right_json
