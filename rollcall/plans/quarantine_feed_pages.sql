-- Every fetch that is not good, with the first reason that applies.
SELECT fetch_id, url, status, fetched_at,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'no_rows' END AS reason
FROM feed_pages
WHERE NOT ((CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END))
