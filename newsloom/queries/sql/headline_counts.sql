SELECT (SELECT count(DISTINCT article_id) FROM bronze_news) AS articles, count(*) AS enriched,
       count(*) FILTER (importance >= 7) AS alerts
FROM ai_results
