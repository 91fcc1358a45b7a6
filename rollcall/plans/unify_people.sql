-- Each attribute from the latest registry row that has it, else the most frequent feed value.
WITH f AS (SELECT * REPLACE (CAST(CAST(coalesce(try_strptime(birthdate, '%Y-%m-%d'), try_strptime(birthdate, '%Y/%m/%d')) AS DATE) AS VARCHAR) AS birthdate)
           FROM feed_people WHERE emd5 <> 'd41d8cd98f00b204e9800998ecf8427e'),
     r AS (SELECT * REPLACE (CAST(birthdate AS VARCHAR) AS birthdate) FROM registry_people WHERE emd5 <> 'd41d8cd98f00b204e9800998ecf8427e'),
     fl AS (UNPIVOT (SELECT emd5, name, job, company, address, birthdate, sex FROM f) ON name, job, company, address, birthdate, sex INTO NAME attribute VALUE v),
     rl AS (UNPIVOT (SELECT emd5, updated_at, person_id, name, job, company, address, birthdate, sex FROM r) ON name, job, company, address, birthdate, sex INTO NAME attribute VALUE v),
     c AS (SELECT emd5, attribute, v, 2 AS source, row_number() OVER (PARTITION BY emd5, attribute ORDER BY count(*) DESC, v) AS place
           FROM fl WHERE v <> '' GROUP BY emd5, attribute, v
           UNION ALL
           SELECT emd5, attribute, v, 1, row_number() OVER (PARTITION BY emd5, attribute ORDER BY updated_at DESC NULLS LAST, person_id DESC) FROM rl WHERE v <> ''),
     b AS (SELECT emd5, attribute, arg_min(v, source) AS v FROM c WHERE place = 1 GROUP BY emd5, attribute),
     k AS (SELECT emd5 FROM f UNION SELECT emd5 FROM r)
SELECT k.emd5,
       max(v) FILTER (WHERE attribute = 'name') AS name, max(v) FILTER (WHERE attribute = 'job') AS job,
       max(v) FILTER (WHERE attribute = 'company') AS company, max(v) FILTER (WHERE attribute = 'address') AS address,
       CAST(max(v) FILTER (WHERE attribute = 'birthdate') AS DATE) AS birthdate, max(v) FILTER (WHERE attribute = 'sex') AS sex,
       k.emd5 IN (SELECT emd5 FROM f) AS in_left, k.emd5 IN (SELECT emd5 FROM r) AS in_right
FROM k LEFT JOIN b ON k.emd5 = b.emd5 GROUP BY k.emd5
