-- Offset range, counts, redeliveries and time range per topic partition.
WITH rows AS (SELECT topic, "partition", "offset", "timestamp" FROM text_lines
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM pairs_left
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM pairs_right
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM vocab_a
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM vocab_b
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM count_updates
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM object_records),
per AS (SELECT topic, "partition", "offset", count(*) AS copies, any_value("timestamp") AS ts FROM rows GROUP BY ALL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS gaps, sum(copies) - count(*) AS redelivered,
       min(ts) FILTER (WHERE epoch_us(ts) <> -1000) AS min_time, max(ts) FILTER (WHERE epoch_us(ts) <> -1000) AS max_time,
       count(*) FILTER (WHERE epoch_us(ts) = -1000) AS untimed
FROM per GROUP BY topic, "partition"
