-- uses: accepted_updates
SELECT write_id, article_id, model,
       concat_ws(',', if(category IS NULL, 'category', NULL),
                 if(importance BETWEEN 1 AND 10, NULL, 'importance'),
                 if(reason IS NULL, 'reason', NULL), if(sentiment IS NULL, 'sentiment', NULL),
                 if(summary IS NULL, 'summary', NULL)) AS bad_fields
FROM ai_updates WHERE write_id NOT IN (SELECT write_id FROM accepted_updates)
