-- Records of both crawls' pages of the URLs that the later one fetched well, counted and compared.
WITH
     ag AS (SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     ae AS (SELECT url, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM ag WHERE rn = 1),
     a AS (SELECT url, json_extract_string(body, '$.rows[' || p || '].address') AS left_address, json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate, json_extract_string(body, '$.rows[' || p || '].company') AS left_company, json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5, json_extract_string(body, '$.rows[' || p || '].id') AS left_id, json_extract_string(body, '$.rows[' || p || '].job') AS left_job, json_extract_string(body, '$.rows[' || p || '].name') AS left_name, json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex FROM ae),
     bg AS (SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_recrawl WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     be AS (SELECT url, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM bg WHERE rn = 1),
     b AS (SELECT url, json_extract_string(body, '$.rows[' || p || '].address') AS left_address, json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate, json_extract_string(body, '$.rows[' || p || '].company') AS left_company, json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5, json_extract_string(body, '$.rows[' || p || '].id') AS left_id, json_extract_string(body, '$.rows[' || p || '].job') AS left_job, json_extract_string(body, '$.rows[' || p || '].name') AS left_name, json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex FROM be),
     c AS (SELECT *, 1 AS x, 0 AS y FROM a WHERE url IN (SELECT url FROM bg) UNION ALL SELECT *, 0, 1 FROM b)
SELECT * EXCLUDE (x, y), sum(x) AS rows_before, sum(y) AS rows_after FROM c GROUP BY ALL HAVING sum(x) <> sum(y)
