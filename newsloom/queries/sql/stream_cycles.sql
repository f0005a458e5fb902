-- uses: silver_rebuild, stream_dedup, first_turns
SELECT article_id, title, source AS source_domain, published,
       1 + length(regexp_replace(content_clean, '[^ ]+', '', 'g')) AS word_count,
       coalesce(kept.importance, turn.importance) AS importance,
       coalesce(kept.category, turn.category) AS category,
       coalesce(kept.model, turn.model) AS model
FROM (SELECT * FROM silver_rebuild UNION ALL BY NAME SELECT * FROM stream_dedup)
LEFT JOIN ai_results kept USING (article_id)
-- An article that lacks a required field fails the checks of every cycle, so nothing is scored.
LEFT JOIN (
    SELECT * FROM first_turns
    WHERE NOT EXISTS (FROM silver_rebuild WHERE title IS NULL OR url IS NULL OR source IS NULL)
) turn USING (article_id)
