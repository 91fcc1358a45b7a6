-- Distinct non-NULL keys per side.
SELECT DISTINCT 'left' AS side, emd5 FROM feed_people WHERE emd5 IS NOT NULL
UNION ALL
SELECT DISTINCT 'right' AS side, emd5 FROM registry_people WHERE emd5 IS NOT NULL
