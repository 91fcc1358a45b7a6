-- Feed rows without a registry row of their key, paired with registry rows of the same name words and birth date.
WITH w AS (SELECT 'f' AS side, id, emd5, NULL AS person_id, name, CAST(coalesce(try_strptime(birthdate, '%Y-%m-%d'), try_strptime(birthdate, '%Y/%m/%d')) AS DATE) AS born
           FROM feed_people WHERE emd5 IS NULL OR emd5 NOT IN (SELECT emd5 FROM registry_people WHERE emd5 IS NOT NULL)
           UNION ALL
           SELECT 'r', NULL, emd5, person_id, name, birthdate FROM registry_people),
     n AS (SELECT * REPLACE (array_to_string(list_filter(regexp_split_to_array(lower(name), '[\s\x0b\x{85}\p{Z}]+'),
                                                         lambda x: x <> '' AND NOT regexp_full_match(x, '\p{L}\p{M}*\.?')), ' ') AS name) FROM w)
SELECT DISTINCT f.id AS left_id, f.emd5 AS left_emd5, r.person_id, r.emd5 AS right_emd5
FROM n f JOIN n r ON f.side = 'f' AND r.side = 'r' AND f.name = r.name AND f.born = r.born
WHERE f.name <> ''
