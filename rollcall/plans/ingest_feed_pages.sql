-- Every record of each URL's latest good fetch, prefixed.
WITH g AS (SELECT fetch_id, url, fetched_at, body FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM g),
     e AS (SELECT unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM r WHERE rn = 1)
SELECT json_extract_string(body, '$.rows[' || p || '].address') AS left_address,
       json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate,
       json_extract_string(body, '$.rows[' || p || '].company') AS left_company,
       json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5,
       json_extract_string(body, '$.rows[' || p || '].id') AS left_id,
       json_extract_string(body, '$.rows[' || p || '].job') AS left_job,
       json_extract_string(body, '$.rows[' || p || '].name') AS left_name,
       json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex
FROM e
