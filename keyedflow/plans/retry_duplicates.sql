-- Text-line records repeating an earlier record of their partition (same key, value, time).
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, timestamp FROM text_lines),
g AS (SELECT *, min("offset") OVER w AS first_offset, count(*) OVER w AS copies FROM recs
      WINDOW w AS (PARTITION BY "partition", key, value, "timestamp"))
SELECT "partition", "offset", first_offset, copies FROM g WHERE copies >= 2 AND "offset" <> first_offset
