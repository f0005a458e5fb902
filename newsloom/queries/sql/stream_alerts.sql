-- uses: silver_rebuild, accepted_updates
SELECT DISTINCT ON (article_id) article_id, write_id, importance, summary, processed_at, title, url
FROM accepted_updates JOIN silver_rebuild USING (article_id)
WHERE importance >= 7
  AND article_id NOT IN (SELECT article_id FROM ai_results WHERE importance >= 7)
ORDER BY write_id
