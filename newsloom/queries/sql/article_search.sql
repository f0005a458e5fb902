-- uses: silver_rebuild
SELECT (row_number() OVER (ORDER BY published DESC NULLS LAST, article_id))::INT AS pos,
       article_id, published, title, source, url, importance, category
FROM silver_rebuild LEFT JOIN ai_results USING (article_id)
WHERE contains(lower(title), 'café') OR contains(lower(content_clean), 'café')
QUALIFY pos <= 100
