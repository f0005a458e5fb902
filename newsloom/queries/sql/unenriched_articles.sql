-- uses: silver_rebuild
SELECT row_number() OVER (ORDER BY published DESC NULLS LAST, article_id) AS queue_pos,
       article_id, title, source, url, published, content_clean
FROM silver_rebuild WHERE article_id NOT IN (SELECT article_id FROM ai_results)
