-- uses: gold_metrics
SELECT source_domain AS source, count(*) AS articles, count(*) - count(published) AS undated,
       sum(copies)::BIGINT AS deliveries, avg(word_count) AS avg_words, count(model) AS enriched,
       count(*) FILTER (importance >= 7) AS alerts, avg(importance) AS avg_importance,
       max(published) AS last_published
FROM gold_metrics
JOIN (SELECT article_id, count(*) AS copies FROM bronze_news GROUP BY ALL) USING (article_id)
LEFT JOIN ai_results USING (article_id)
GROUP BY ALL
