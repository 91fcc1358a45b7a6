-- Every person of the four tables with their state at each load, counted.
WITH p AS (SELECT emd5 FROM feed_people_before UNION SELECT emd5 FROM registry_people_before UNION SELECT emd5 FROM feed_people UNION SELECT emd5 FROM registry_people),
     s AS (SELECT CASE WHEN emd5 IN (SELECT emd5 FROM feed_people_before WHERE emd5 IS NOT NULL)
                       THEN CASE WHEN emd5 IN (SELECT emd5 FROM registry_people_before WHERE emd5 IS NOT NULL) THEN 'both' ELSE 'left' END
                       ELSE CASE WHEN emd5 IN (SELECT emd5 FROM registry_people_before WHERE emd5 IS NOT NULL) THEN 'right' ELSE 'none' END END AS state_before,
                  CASE WHEN emd5 IN (SELECT emd5 FROM feed_people WHERE emd5 IS NOT NULL)
                       THEN CASE WHEN emd5 IN (SELECT emd5 FROM registry_people WHERE emd5 IS NOT NULL) THEN 'both' ELSE 'left' END
                       ELSE CASE WHEN emd5 IN (SELECT emd5 FROM registry_people WHERE emd5 IS NOT NULL) THEN 'right' ELSE 'none' END END AS state_after
           FROM p WHERE emd5 IS NOT NULL)
SELECT state_before, state_after, count(*) AS n_people FROM s GROUP BY ALL
