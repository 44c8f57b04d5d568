-- Every listen_events message that is one JSON object, fields typed by their declared schema.
SELECT part_no, msg_offset,
       TRY_CAST(j->>'artist' AS VARCHAR) AS "artist",
       TRY_CAST(j->>'song' AS VARCHAR) AS "song",
       TRY_CAST(j->>'duration' AS DOUBLE) AS "duration",
       TRY_CAST(j->>'ts' AS BIGINT) AS "ts",
       TRY_CAST(coalesce(j->>'sessionId', j->>'sessionid') AS INTEGER) AS "sessionId",
       TRY_CAST(j->>'auth' AS VARCHAR) AS "auth",
       TRY_CAST(j->>'level' AS VARCHAR) AS "level",
       TRY_CAST(j->>'itemInSession' AS INTEGER) AS "itemInSession",
       TRY_CAST(j->>'city' AS VARCHAR) AS "city",
       TRY_CAST(j->>'zip' AS INTEGER) AS "zip",
       TRY_CAST(j->>'state' AS VARCHAR) AS "state",
       TRY_CAST(j->>'userAgent' AS VARCHAR) AS "userAgent",
       TRY_CAST(j->>'lon' AS DOUBLE) AS "lon",
       TRY_CAST(j->>'lat' AS DOUBLE) AS "lat",
       TRY_CAST(j->>'userId' AS BIGINT) AS "userId",
       TRY_CAST(j->>'lastName' AS VARCHAR) AS "lastName",
       TRY_CAST(j->>'firstName' AS VARCHAR) AS "firstName",
       TRY_CAST(j->>'gender' AS VARCHAR) AS "gender",
       TRY_CAST(j->>'registration' AS BIGINT) AS "registration"
FROM (SELECT part_no, msg_offset, TRY(decode(value)) AS j FROM topic_messages
      WHERE topic = 'listen_events')
WHERE CASE WHEN j IS NULL THEN FALSE WHEN NOT json_valid(j) THEN FALSE ELSE json_type(j) = 'OBJECT' END
