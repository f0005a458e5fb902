-- uses: first_turns
SELECT * REPLACE (coalesce(status, 'failed') AS status, coalesce(attempts, 3) AS attempts)
FROM (SELECT article_id FROM bronze_news EXCEPT SELECT article_id FROM ai_results)
LEFT JOIN first_turns USING (article_id)
