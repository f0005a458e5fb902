SELECT count(*) AS deliveries, count(DISTINCT kafka_offset) AS offsets,
       count(DISTINCT article_id) AS articles, count(DISTINCT ingested_at) AS batches
FROM bronze_news
