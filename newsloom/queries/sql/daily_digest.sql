-- uses: enriched_articles
SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS digest_day, category,
       (row_number() OVER (
           PARTITION BY digest_day, category
           ORDER BY importance DESC, published DESC NULLS LAST, article_id
       ))::INT AS pos,
       article_id, title, source, importance, summary,
       count(*) OVER (PARTITION BY digest_day, category) AS alerts
FROM enriched_articles WHERE importance >= 7 QUALIFY pos <= 5
