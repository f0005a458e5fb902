-- uses: silver_normalize
SELECT DISTINCT ON (article_id) * EXCLUDE (kafka_offset)
FROM silver_normalize ORDER BY ingested_at, kafka_offset
