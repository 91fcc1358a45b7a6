-- Metrics with the left roster ingested from the feed's pages.
WITH g AS (SELECT fetch_id, url, fetched_at, body FROM feed_pages WHERE (CASE WHEN status <> 200 OR body IS NULL OR trim(body, ' '||chr(9)||chr(10)||chr(13)) = '' THEN false WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.rows'), '') <> 'ARRAY' THEN false ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.rows[*]'), lambda x: json_type(x) = 'OBJECT')), true) END)),
     r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM g),
     e AS (SELECT unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p, body FROM r WHERE rn = 1),
     ing AS (SELECT json_extract_string(body, '$.rows[' || p || '].address') AS left_address,
       json_extract_string(body, '$.rows[' || p || '].birthdate') AS left_birthdate,
       json_extract_string(body, '$.rows[' || p || '].company') AS left_company,
       json_extract_string(body, '$.rows[' || p || '].emd5') AS left_emd5,
       json_extract_string(body, '$.rows[' || p || '].id') AS left_id,
       json_extract_string(body, '$.rows[' || p || '].job') AS left_job,
       json_extract_string(body, '$.rows[' || p || '].name') AS left_name,
       json_extract_string(body, '$.rows[' || p || '].sex') AS left_sex
FROM e),
     fl AS (SELECT left_emd5 AS emd5, left_job AS job FROM ing),
     m AS (SELECT l.emd5, l.job AS lj, r.job AS rj FROM fl l JOIN registry_people r ON l.emd5 = r.emd5),
     c AS (SELECT (SELECT count(DISTINCT emd5) FROM m) AS n_both,
                  (SELECT count(DISTINCT emd5) FROM fl WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_left_only,
                  (SELECT count(DISTINCT emd5) FROM registry_people WHERE emd5 NOT IN (SELECT emd5 FROM m)) AS n_right_only,
                  (SELECT count(*) FROM m WHERE lj = rj) AS same_attribute_rows,
                  (SELECT count(*) FROM fl WHERE emd5 IS NULL)
                    + (SELECT count(*) FROM registry_people WHERE emd5 IS NULL) AS null_key_rows,
                  (SELECT count(DISTINCT emd5) FROM m WHERE lj = rj) AS n_same_keys)
SELECT n_both, n_left_only, n_right_only, same_attribute_rows, null_key_rows,
       CASE WHEN n_both > 0 THEN (n_both - same_attribute_rows) / n_both * 100 END AS pct_different,
       CASE WHEN n_both > 0 THEN (n_both - n_same_keys) / n_both * 100 END AS pct_different_keys
FROM c
