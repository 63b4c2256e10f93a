-- The latest commit of every consumer group on every partition, with the number of distinct commits.
WITH d AS (SELECT DISTINCT group_id, msg_partition, next_offset, committed_at FROM offset_commits),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY group_id, msg_partition ORDER BY committed_at DESC, next_offset DESC) AS rn,
           count(*) OVER (PARTITION BY group_id, msg_partition) AS commits
    FROM d
)
SELECT group_id, msg_partition, next_offset, committed_at, CAST(commits AS BIGINT) AS commits FROM ranked WHERE rn = 1
