-- Messages that are NULL, not UTF-8, not valid JSON, or JSON other than an object.
SELECT topic, part_no, msg_offset, value
FROM (SELECT *, TRY(decode(value)) AS j FROM topic_messages)
WHERE CASE WHEN j IS NULL THEN TRUE WHEN NOT json_valid(j) THEN TRUE
           ELSE json_type(j) <> 'OBJECT' END
