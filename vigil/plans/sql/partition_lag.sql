-- Per topic partition: the alarm group's position, pending records and the oldest pending arrival.
WITH pos AS (SELECT msg_partition, next_offset FROM ({current_positions}) WHERE group_id = 'alarm-eval'),
t AS (SELECT msg_partition, msg_offset, broker_ts FROM reading_messages WHERE topic = 'plant.readings.v1')
SELECT t.msg_partition,
       max(p.next_offset) AS position,
       CASE WHEN max(p.next_offset) IS NOT NULL
            THEN CAST(count(*) FILTER (WHERE t.msg_offset >= p.next_offset) AS BIGINT) END AS pending,
       min(t.broker_ts) FILTER (WHERE t.msg_offset >= p.next_offset) AS oldest_pending
FROM t LEFT JOIN pos p USING (msg_partition)
GROUP BY t.msg_partition
