-- Every feed row against every registry row: shares of agreement, their weights, and scores of pairs agreeing twice.
WITH w AS (SELECT 'f' AS side, id, emd5, NULL AS person_id, name, address, sex, job, company,
                  CAST(coalesce(try_strptime(birthdate, '%Y-%m-%d'), try_strptime(birthdate, '%Y/%m/%d')) AS DATE) AS born FROM feed_people
           UNION ALL
           SELECT 'r', NULL, emd5, person_id, name, address, sex, job, company, birthdate FROM registry_people),
     n AS MATERIALIZED (SELECT side, id, emd5, person_id, nullif(emd5, 'd41d8cd98f00b204e9800998ecf8427e') AS key, born,
                  nullif(array_to_string(list_filter(regexp_split_to_array(lower(name), '[\s\x0b\x{85}\p{Z}]+'),
                                                     lambda x: x <> '' AND NOT regexp_full_match(x, '\p{L}\p{M}*\.?')), ' '), '') AS name,
                  nullif(address, '') AS address, nullif(sex, '') AS sex, nullif(job, '') AS job, nullif(company, '') AS company
           FROM w),
     f AS (SELECT * FROM n WHERE side = 'f'),
     r AS (SELECT * FROM n WHERE side = 'r'),
     pair AS (SELECT f.key = r.key AS matched, f.name = r.name AS name, f.born = r.born AS born, f.address = r.address AS address,
                     f.sex = r.sex AS sex, f.job = r.job AS job, f.company = r.company AS company
              FROM f CROSS JOIN r),
     share AS (SELECT [(count_if(name) + 1) / (count(name) + 2), (count_if(born) + 1) / (count(born) + 2), (count_if(address) + 1) / (count(address) + 2),
                       (count_if(sex) + 1) / (count(sex) + 2), (count_if(job) + 1) / (count(job) + 2), (count_if(company) + 1) / (count(company) + 2)] AS u,
                      [(count_if(name AND matched) + 1) / (count(name) FILTER (matched) + 2), (count_if(born AND matched) + 1) / (count(born) FILTER (matched) + 2),
                       (count_if(address AND matched) + 1) / (count(address) FILTER (matched) + 2), (count_if(sex AND matched) + 1) / (count(sex) FILTER (matched) + 2),
                       (count_if(job AND matched) + 1) / (count(job) FILTER (matched) + 2), (count_if(company AND matched) + 1) / (count(company) FILTER (matched) + 2)] AS m
               FROM pair),
     candidate AS (SELECT f.id, f.emd5, r.person_id, [f.name = r.name, f.born = r.born, f.address = r.address, f.sex = r.sex, f.job = r.job, f.company = r.company] AS same
                   FROM f JOIN r ON (f.name = r.name AND f.born = r.born) OR (f.name = r.name AND f.address = r.address) OR (f.born = r.born AND f.address = r.address)
                   WHERE f.key IS NULL OR f.key NOT IN (SELECT key FROM r WHERE key IS NOT NULL))
SELECT id AS left_id, emd5 AS left_emd5, person_id,
       max(list_sum([CASE WHEN same[i] THEN log2(m[i] / u[i]) WHEN NOT same[i] THEN log2((1 - m[i]) / (1 - u[i])) ELSE 0 END FOR i IN range(1, 7)])) AS score
FROM candidate CROSS JOIN share
GROUP BY ALL
