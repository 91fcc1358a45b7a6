-- Records with a NULL key per side and together.
SELECT a AS left_null_key_rows, b AS right_null_key_rows, a + b AS null_key_rows
FROM (SELECT (SELECT count(*) FROM feed_people WHERE emd5 IS NULL) AS a,
             (SELECT count(*) FROM registry_people WHERE emd5 IS NULL) AS b)
