-- Good fetches whose stated num_rows is missing, not an integer, or not the number of records.
WITH g0 AS MATERIALIZED (SELECT fetch_id, url, body FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     g AS (SELECT fetch_id, url,
                  CASE WHEN json_type(body, '$.num_rows') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.num_rows') AS BIGINT) END AS num_rows,
                  CAST(json_array_length(body, '$.rows') AS BIGINT) AS row_count
           FROM g0)
SELECT fetch_id, url, num_rows, row_count FROM g WHERE num_rows IS NULL OR num_rows <> row_count
