WITH messages AS (
    SELECT *, payload IS NOT NULL
              AND row_number() OVER (PARTITION BY payload ORDER BY broker_time, topic_partition, topic_offset) > 1
              AS is_resent
    FROM ({{message_objects}})
)
SELECT topic_partition, count(*) AS message_count,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS skipped_offsets,
       count(*) FILTER (object IS NULL) AS unreadable_count,
       count(*) FILTER (is_resent) AS resent_count
FROM messages
GROUP BY topic_partition
