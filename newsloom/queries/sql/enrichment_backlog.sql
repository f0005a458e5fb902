SELECT count(*) AS backlog
FROM (SELECT article_id FROM bronze_news EXCEPT SELECT article_id FROM ai_results)
