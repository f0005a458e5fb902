-- uses: headline_counts, articles_by_source, articles_by_hour, articles_by_category, importance_histogram
SELECT 'total' AS chart, unnest(['articles', 'enriched', 'alerts']) AS label,
       unnest([articles, enriched, alerts]) AS articles
FROM headline_counts
UNION ALL SELECT 'source', source, articles FROM articles_by_source
UNION ALL SELECT 'hour', publish_hour::VARCHAR, articles FROM articles_by_hour
UNION ALL SELECT 'category', category, articles FROM articles_by_category
UNION ALL SELECT 'importance', importance::VARCHAR, articles FROM importance_histogram
