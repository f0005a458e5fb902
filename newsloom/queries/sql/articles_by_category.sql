SELECT category, count(*) AS articles FROM ai_results GROUP BY ALL
