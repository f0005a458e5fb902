SELECT * REPLACE (coalesce(array_to_string(keywords, ', '), '') AS keywords) FROM ai_results
