-- Commits whose offset is below the greatest offset of an earlier commit of the group and partition.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM commit_log
           WHERE committed_offset <> -1),
h AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM c)
SELECT group_id, topic, "partition", commit_time, committed_offset, high FROM h WHERE committed_offset < high
