-- Time and offsets between successive commits of each consumer group and partition.
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM commit_log
           WHERE committed_offset <> -1),
p AS (SELECT *, lag(commit_time) OVER w AS previous_time, lag(committed_offset) OVER w AS previous_offset FROM c
      WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset))
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_time, previous_offset,
       (epoch_us(commit_time) - epoch_us(previous_time)) / 1e6 AS gap_seconds,
       committed_offset - previous_offset AS advanced
FROM p WHERE previous_time IS NOT NULL
