-- Records as nodes of a graph of keys and names with dates; a person is all that can be reached.
WITH RECURSIVE
     w AS (SELECT 'left' AS side, id AS record_id, emd5, name, CAST(coalesce(try_strptime(birthdate, '%Y-%m-%d'), try_strptime(birthdate, '%Y/%m/%d')) AS DATE) AS born FROM feed_people
           UNION ALL
           SELECT 'right', CAST(person_id AS VARCHAR), emd5, name, birthdate FROM registry_people),
     n AS (SELECT side, record_id, emd5, nullif(emd5, 'd41d8cd98f00b204e9800998ecf8427e') AS key,
                  nullif(array_to_string(list_filter(regexp_split_to_array(lower(name), '[\s\x0b\x{85}\p{Z}]+'),
                                                     lambda x: x <> '' AND NOT regexp_full_match(x, '\p{L}\p{M}*\.?')), ' '), '') || ' ' || born AS who
           FROM w),
     link AS (SELECT DISTINCT key, who FROM n WHERE key IS NOT NULL AND who IS NOT NULL),
     reached(start, who) AS (SELECT DISTINCT who, who FROM n WHERE who IS NOT NULL
                             UNION
                             SELECT r.start, b.who FROM reached r JOIN link a ON a.who = r.who JOIN link b ON b.key = a.key),
     named AS (SELECT start AS who, min(key) AS person FROM reached LEFT JOIN link USING (who) GROUP BY start),
     keyed AS (SELECT key, min(person) AS person FROM link JOIN named USING (who) GROUP BY key)
SELECT side, record_id, emd5, coalesce(keyed.person, n.key, named.person, n.who) AS person
FROM n LEFT JOIN keyed USING (key) LEFT JOIN named ON n.who = named.who
WHERE n.key IS NOT NULL OR n.who IS NOT NULL
