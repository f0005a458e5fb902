-- uses: silver_normalize
WITH marked AS (
    SELECT *, (title, content_clean) IS DISTINCT FROM lag((title, content_clean)) OVER w AS starts
    FROM (SELECT DISTINCT * FROM silver_normalize)
    WINDOW w AS (PARTITION BY article_id ORDER BY ingested_at, kafka_offset)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER w AS version_no
    FROM marked WINDOW w AS (PARTITION BY article_id ORDER BY ingested_at, kafka_offset)
)
SELECT article_id, version_no, title, length(content_clean) AS content_length,
       min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY article_id ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM numbered GROUP BY article_id, version_no, title, content_clean
