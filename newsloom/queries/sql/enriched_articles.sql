-- uses: silver_rebuild, flat_enrichments
SELECT * EXCLUDE (fetched_at, content_clean, ingested_at)
FROM silver_rebuild JOIN flat_enrichments USING (article_id)
