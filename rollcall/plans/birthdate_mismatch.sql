-- Birth-date agreement over the plain join, the feed's text read as yyyy-MM-dd or yyyy/MM/dd.
WITH l AS (SELECT emd5, birthdate,
                  coalesce(try_strptime(birthdate, '%Y-%m-%d'), try_strptime(birthdate, '%Y/%m/%d'))::DATE AS d
           FROM feed_people),
     m AS (SELECT l.emd5, l.d = r.birthdate AS eq FROM l JOIN registry_people r ON l.emd5 = r.emd5),
     c AS (SELECT count(DISTINCT emd5) AS n_both, count(*) FILTER (WHERE eq) AS same_pairs,
                  count(DISTINCT CASE WHEN eq THEN emd5 END) AS same_keys FROM m)
SELECT n_both, same_pairs, same_keys,
       CASE WHEN n_both > 0 THEN (n_both - same_pairs) / n_both * 100 END AS pct_different,
       CASE WHEN n_both > 0 THEN (n_both - same_keys) / n_both * 100 END AS pct_different_keys,
       (SELECT count(*) FROM l WHERE birthdate IS NOT NULL AND d IS NULL) AS unreadable_feed_dates
FROM c
