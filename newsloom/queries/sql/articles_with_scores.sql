-- uses: silver_rebuild
SELECT article_id, published, title, source, url, importance, category
FROM silver_rebuild LEFT JOIN ai_results USING (article_id)
