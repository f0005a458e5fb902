WITH documents AS (
    SELECT *, try_cast(payload AS JSON) AS doc FROM bronze_news
), timed AS (
    SELECT *, [if(t SIMILAR TO
                  '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-][\d:]+)?',
                  try_cast(if(t SIMILAR TO '.{19}(\.\d+)?', t || 'Z', t) AS TIMESTAMPTZ), NULL)
               FOR t IN [doc ->> 'published', doc ->> 'fetched_at']] AS times
    FROM documents
)
SELECT article_id, trim(doc ->> 'title') AS title, doc ->> 'url' AS url,
       doc ->> 'source' AS source, times[1] AS published, times[2] AS fetched_at,
       coalesce(doc ->> 'content', '').regexp_replace('<[^>]*>', ' ', 'g').trim() AS content_clean,
       ingested_at, kafka_offset
FROM timed
