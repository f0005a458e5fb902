-- uses: envelopes
WITH texts AS (
    SELECT 'raw' AS origin, kafka_offset AS place, try(decode(record_value)) AS text FROM raw_topic
    UNION ALL
    SELECT 'dead', dead_offset, original_value FROM envelopes
), documents AS (
    SELECT *, try_cast(text AS JSON) AS doc FROM texts
), timed AS (
    SELECT *, [if(t SIMILAR TO
                  '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?',
                  try_cast(if(t SIMILAR TO '.{19}(\.\d+)?', t || 'Z', t) AS TIMESTAMPTZ), NULL)
               FOR t IN [doc ->> 'published', doc ->> 'fetched_at']] AS times
    FROM documents
)
SELECT origin, place, doc ->> 'article_id' AS article_id, doc ->> 'title' AS title,
       doc ->> 'url' AS url, doc ->> 'source' AS source, times[1] AS published,
       coalesce(doc ->> 'content', '') AS content, times[2] AS fetched_at,
       if(json_type(doc) = 'OBJECT', concat_ws(',',
           if(json_type(doc, 'article_id') = 'VARCHAR', NULL, 'article_id'),
           if(json_type(doc, 'content') <> 'VARCHAR', 'content', NULL),
           if(json_exists(doc, 'fetched_at') AND times[2] IS NULL, 'fetched_at', NULL),
           if(json_type(doc, 'published') <> 'NULL' AND times[1] IS NULL, 'published', NULL),
           if(json_type(doc, 'source') = 'VARCHAR', NULL, 'source'),
           if(json_type(doc, 'title') = 'VARCHAR', NULL, 'title'),
           if(json_type(doc, 'url') = 'VARCHAR', NULL, 'url')
       ), 'json') AS bad_fields
FROM timed
