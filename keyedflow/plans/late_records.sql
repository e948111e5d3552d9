-- Pair-topic records trailing their partition's newest earlier time by more than 86,340 s.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp FROM pairs_left UNION ALL SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp FROM pairs_right),
h AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM recs)
SELECT topic, "partition", "offset", "timestamp", (high - epoch_us("timestamp")) / 1e6 AS lateness
FROM h WHERE high IS NOT NULL AND epoch_us("timestamp") < high - 86340000000
