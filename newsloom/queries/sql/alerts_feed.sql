-- uses: enriched_articles
SELECT (row_number() OVER (ORDER BY processed_at DESC, importance DESC, article_id))::INT AS pos,
       article_id, importance, category, sentiment, summary, reason, keywords, processed_at,
       title, url, source, published
FROM enriched_articles WHERE importance >= 7 QUALIFY pos <= 50
