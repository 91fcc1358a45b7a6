-- Per URL, its latest good fetch (ties: larger fetch id) and the number of good fetches.
WITH g AS (SELECT fetch_id, url, fetched_at FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
                  count(*) OVER (PARTITION BY url) AS n_good FROM g)
SELECT url, fetch_id, fetched_at, n_good FROM r WHERE rn = 1
