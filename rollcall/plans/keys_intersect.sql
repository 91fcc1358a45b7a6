-- Distinct keys of the matched pairs.
SELECT DISTINCT l.emd5 FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5
