-- uses: silver_rebuild
SELECT term_id,
       (row_number() OVER (PARTITION BY term_id ORDER BY published DESC NULLS LAST, article_id))::INT
           AS pos,
       article_id, published, title, importance, category
FROM search_terms
JOIN silver_rebuild ON lower(title) LIKE '%' || lower(term) || '%'
                    OR lower(content_clean) LIKE '%' || lower(term) || '%'
LEFT JOIN ai_results USING (article_id)
WHERE term <> '' QUALIFY pos <= 100
