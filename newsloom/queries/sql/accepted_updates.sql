SELECT * REPLACE (coalesce(array_to_string(keywords, ', '), '') AS keywords)
FROM ai_updates
WHERE summary || category || sentiment || reason IS NOT NULL AND importance BETWEEN 1 AND 10
