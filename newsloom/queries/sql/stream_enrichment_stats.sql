-- uses: enrichment_upsert
SELECT category, importance, count(*) AS articles,
       count(*) FILTER (article_id IN (SELECT article_id FROM accepted_updates)) AS updated
FROM enrichment_upsert GROUP BY category, importance
