-- Unescaped entry text per matched pair, by plain concatenation.
SELECT l.emd5,
       '{"' || l.job || '":"' || l.company || '"}' AS left_raw,
       '{"' || r.job || '":"' || r.company || '"}' AS right_raw
FROM feed_people l JOIN registry_people r ON l.emd5 = r.emd5
