-- Resume position, offset range and unread records per consumer group and partition.
WITH log AS (SELECT DISTINCT * FROM commit_log),
rows AS (SELECT DISTINCT topic, "partition", "offset" FROM text_lines
         UNION ALL SELECT DISTINCT topic, "partition", "offset" FROM count_updates),
ranges AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM rows GROUP BY ALL),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed,
                  count(*) AS commits, max(commit_time) AS last_commit_time FROM log GROUP BY ALL),
pos AS (SELECT latest.*, ranges.first_offset, ranges.end_offset,
               (committed = -1 OR ranges.first_offset IS NULL OR committed < ranges.first_offset OR committed > ranges.end_offset) AS reset
        FROM latest LEFT JOIN ranges USING (topic, "partition")),
p AS (SELECT *, CASE WHEN reset THEN first_offset ELSE committed END AS position FROM pos)
SELECT p.group_id, p.topic, p."partition", p.position, p.reset, p.first_offset, p.end_offset,
       (SELECT count(*) FROM rows WHERE rows.topic = p.topic AND rows."partition" = p."partition"
                                    AND rows."offset" >= p.position) AS lag,
       p.commits, p.last_commit_time
FROM p
