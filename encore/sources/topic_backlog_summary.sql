-- Backlog per topic partition with the count of messages ingestion would skip.
SELECT topic, part_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts,
       sum(CASE WHEN j IS NULL THEN 1 WHEN NOT json_valid(j) THEN 1
                WHEN json_type(j) <> 'OBJECT' THEN 1 ELSE 0 END)::BIGINT AS malformed
FROM (SELECT *, TRY(decode(value)) AS j FROM topic_messages)
GROUP BY topic, part_no
