-- uses: enrichment_upsert
SELECT article_id, if(was.article_id IS NULL, 'inserted', 'replaced') AS change_type,
       accepted_writes, was.importance AS old_importance, becomes.importance AS new_importance,
       was.category AS old_category, becomes.category AS new_category,
       CASE WHEN new_importance >= 7 AND coalesce(old_importance, 0) < 7 THEN 'raised'
            WHEN new_importance < 7 AND old_importance >= 7 THEN 'withdrawn'
            ELSE 'none' END AS alert_change
FROM (SELECT article_id, count(*) AS accepted_writes FROM accepted_updates GROUP BY ALL)
JOIN enrichment_upsert becomes USING (article_id)
LEFT JOIN ai_results was USING (article_id)
