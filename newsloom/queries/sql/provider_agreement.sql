-- uses: judged_calls
SELECT p.category, count(*) AS articles,
       count(*) FILTER (p.category = f.category) AS same_category,
       count(*) FILTER (p.sentiment = f.sentiment) AS same_sentiment,
       count(*) FILTER (p.importance >= 7 AND f.importance < 7) AS alerts_missed,
       count(*) FILTER (p.importance < 7 AND f.importance >= 7) AS alerts_added,
       avg(abs(p.importance - f.importance)) AS mean_abs_diff
FROM judged_calls p JOIN judged_calls f USING (article_id, call_no, outcome)
WHERE call_no = 1 AND outcome = 'ok' AND p.model = 'primary/large' AND f.model = 'fallback/small'
GROUP BY ALL
