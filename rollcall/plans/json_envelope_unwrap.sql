-- One row per record of every good fetch, with its index in the page.
WITH g AS (SELECT fetch_id, body FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     e AS (SELECT fetch_id, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS position, body FROM g)
SELECT fetch_id, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.rows[' || position || '].address') AS address,
       json_extract_string(body, '$.rows[' || position || '].birthdate') AS birthdate,
       json_extract_string(body, '$.rows[' || position || '].company') AS company,
       json_extract_string(body, '$.rows[' || position || '].emd5') AS emd5,
       json_extract_string(body, '$.rows[' || position || '].id') AS id,
       json_extract_string(body, '$.rows[' || position || '].job') AS job,
       json_extract_string(body, '$.rows[' || position || '].name') AS name,
       json_extract_string(body, '$.rows[' || position || '].sex') AS sex
FROM e
