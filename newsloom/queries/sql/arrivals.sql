SELECT article_id, arrived_at, processed_at
FROM (SELECT article_id, min(ingested_at) AS arrived_at FROM bronze_news GROUP BY ALL)
LEFT JOIN ai_results USING (article_id)
