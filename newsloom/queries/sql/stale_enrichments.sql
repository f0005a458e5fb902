-- uses: silver_rebuild
SELECT article_id, importance, scored.title AS scored_title, latest.title AS latest_title,
       scored.title IS DISTINCT FROM latest.title AS title_changed,
       scored.content_clean <> latest.content_clean AS content_changed,
       latest.ingested_at AS latest_at
FROM silver_rebuild scored
JOIN (
    SELECT DISTINCT ON (article_id) * FROM silver_normalize
    ORDER BY ingested_at DESC, kafka_offset DESC
) latest USING (article_id)
JOIN ai_results USING (article_id)
WHERE title_changed OR content_changed
