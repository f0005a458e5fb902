WITH marked AS (
    SELECT *, ingested_at > min(ingested_at) OVER (PARTITION BY kafka_offset) AS again,
           ingested_at = min(ingested_at) OVER (PARTITION BY article_id) AS is_new
    FROM bronze_news
), batches AS (
    SELECT ingested_at, count(*) AS deliveries, count(*) FILTER (again) AS redelivered,
           count(DISTINCT article_id) FILTER (is_new) AS new_articles
    FROM marked GROUP BY ALL
)
SELECT *, (sum(new_articles) OVER (ORDER BY ingested_at))::BIGINT AS articles_total FROM batches
