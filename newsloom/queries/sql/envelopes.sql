SELECT dead_offset, doc ->> 'error' AS error, doc ->> 'source_topic' AS source_topic,
       try_cast(doc ->> 'source_offset' AS BIGINT) AS source_offset,
       try_cast(doc ->> 'dead_lettered_at' AS TIMESTAMPTZ) AS dead_lettered_at,
       doc ->> 'original_value' AS original_value
FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS doc FROM dead_topic)
