SELECT topic_partition, topic_offset, try(decode(payload)) AS message FROM gps_raw
